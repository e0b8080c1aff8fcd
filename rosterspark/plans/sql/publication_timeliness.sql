-- uses: valid_saves
WITH months AS (
    SELECT team_id, period, min(service_date) AS first_service,
        count(DISTINCT save_id) AS n_saves, min(saved_at)::DATE AS first_saved_on
    FROM draft_services LEFT JOIN valid_saves USING (team_id, period)
    WHERE service_date IS NOT NULL GROUP BY ALL
)
SELECT *, (first_service - first_saved_on)::INT AS lead_days,
    CASE WHEN n_saves = 0 THEN 'never' WHEN lead_days >= 1 THEN 'on_time' ELSE 'late' END AS status
FROM months
