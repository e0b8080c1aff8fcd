-- uses: dated_shifts
WITH duty_days AS (SELECT DISTINCT team_id, person, service_date FROM dated_shifts)
SELECT team_id, person, d.service_date,
    count(*) FILTER (s.service_date = d.service_date) AS shifts,
    count(*) FILTER (s.service_date >= d.service_date - 27) AS shifts_28d,
    min(nullif(d.service_date - s.service_date, 0))::INT AS rest_days,
    count(*) AS shifts_to_date
FROM duty_days d JOIN dated_shifts s USING (team_id, person)
WHERE s.service_date <= d.service_date
GROUP BY ALL
