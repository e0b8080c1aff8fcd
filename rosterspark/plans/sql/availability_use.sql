-- uses: latest_answers, dated_shifts
WITH offered AS (
    SELECT team_id, person, service_date, 1 AS offer FROM latest_answers WHERE available
), served AS (
    SELECT DISTINCT team_id, person, service_date, 1 AS duty FROM dated_shifts
)
SELECT team_id, date_trunc('month', service_date)::DATE AS month, person, count(offer) AS n_offered,
    count(duty) AS n_served, count(offer + duty) AS n_used,
    count(offer + duty) / nullif(count(offer), 0) AS use_rate
FROM offered FULL JOIN served USING (team_id, person, service_date)
GROUP BY ALL
