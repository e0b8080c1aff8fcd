SELECT team_id, person, service_date, min(reported_at) AS opened_at,
    min(reported_at) FILTER (replacement <> '' AND replacement <> person) AS resolved_at,
    count(DISTINCT notice_id) AS n_notices
FROM dropouts WHERE person <> '' AND service_date IS NOT NULL
GROUP BY ALL HAVING resolved_at IS NULL OR resolved_at > opened_at + INTERVAL 24 HOUR
