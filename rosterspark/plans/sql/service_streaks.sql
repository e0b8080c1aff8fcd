WITH dates AS (
    SELECT DISTINCT team_id, person, service_date,
        dense_rank() OVER (PARTITION BY team_id ORDER BY service_date)
        - dense_rank() OVER (PARTITION BY team_id, person ORDER BY service_date) AS run
    FROM shift_entries WHERE service_date IS NOT NULL
)
SELECT team_id, person, min(service_date) AS first_date, max(service_date) AS last_date,
    count(*) AS n_dates
FROM dates WHERE person <> '' GROUP BY team_id, person, run HAVING count(*) >= 3
