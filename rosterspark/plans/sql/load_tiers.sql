-- uses: declared_loads
WITH tiers AS (
    SELECT doc_id, team_id, period, load_pos, person, shifts,
        CASE WHEN max(shifts) OVER doc = min(shifts) OVER doc THEN ''
            WHEN shifts = max(shifts) OVER doc THEN 'high'
            WHEN shifts = min(shifts) OVER doc THEN 'low'
            ELSE '' END AS tier,
        declared_loads.tier AS declared_tier
    FROM declared_loads
    WHERE shifts IS NOT NULL
    WINDOW doc AS (PARTITION BY doc_id)
)
SELECT *, tier = declared_tier AS agrees FROM tiers
