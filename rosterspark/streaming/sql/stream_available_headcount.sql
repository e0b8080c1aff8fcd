-- uses: latest_answers
SELECT team_id, service_date, count(*) FILTER (available) AS n_yes,
    count(*) FILTER (NOT available) AS n_no, count(*) FILTER (available IS NULL) AS n_blank,
    n_yes < 5 AS short_handed
FROM latest_answers GROUP BY team_id, service_date
