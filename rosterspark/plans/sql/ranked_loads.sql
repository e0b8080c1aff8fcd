-- uses: person_loads
SELECT *, (row_number() OVER (team_month ORDER BY shifts DESC, person) - 1)::INT AS load_pos,
    CASE WHEN max(shifts) OVER team_month = min(shifts) OVER team_month THEN ''
        WHEN shifts = max(shifts) OVER team_month THEN 'high'
        WHEN shifts = min(shifts) OVER team_month THEN 'low'
        ELSE '' END AS tier
FROM person_loads
WINDOW team_month AS (PARTITION BY team_id, period)
