WITH served AS (
    SELECT team_id, service_id, person, count(*) OVER (PARTITION BY team_id, person) AS n
    FROM shift_entries WHERE person <> '' GROUP BY team_id, service_id, person
)
SELECT team_id, a.person AS person_a, b.person AS person_b, count(*) AS n_together,
    a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS overlap
FROM served a JOIN served b USING (team_id, service_id)
WHERE a.person < b.person
GROUP BY team_id, a.person, b.person, a.n, b.n
