-- uses: person_loads
WITH gaps AS (
    SELECT team_id, period, sum(abs(a.shifts - b.shifts)) AS total_gap
    FROM person_loads a JOIN person_loads b USING (team_id, period) GROUP BY ALL
)
SELECT team_id, period, count(*) AS n_people, sum(shifts)::BIGINT AS n_shifts,
    min(shifts) AS min_load, max(shifts) AS max_load, median(shifts) AS median_load,
    any_value(total_gap) / (2 * n_people * n_shifts) AS gini
FROM person_loads JOIN gaps USING (team_id, period)
GROUP BY team_id, period
