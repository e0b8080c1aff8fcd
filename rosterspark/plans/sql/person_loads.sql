SELECT team_id, period, person, count(*) AS shifts
FROM shift_entries WHERE person <> '' GROUP BY ALL
