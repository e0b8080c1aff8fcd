-- uses: service_calendar
WITH dates AS (
    SELECT draft_id, service_date, count(service_id) AS n_services,
        count(c.day_type) > 0 AS expected,
        bool_or(s.day_type IS DISTINCT FROM c.day_type) AS mistyped
    FROM service_calendar c FULL JOIN draft_services s USING (draft_id, service_date)
    WHERE service_date IS NOT NULL GROUP BY ALL
), issues AS (
    SELECT *, 'missing' AS issue FROM dates WHERE n_services = 0
    UNION ALL SELECT *, 'off_calendar' FROM dates WHERE NOT expected
    UNION ALL SELECT *, 'repeated' FROM dates WHERE n_services > 1
    UNION ALL SELECT *, 'wrong_type' FROM dates WHERE expected AND n_services > 0 AND mistyped
)
SELECT draft_id, team_id, service_date, issue, n_services
FROM issues JOIN roster_drafts USING (draft_id)
