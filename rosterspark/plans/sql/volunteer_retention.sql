WITH active AS (
    SELECT DISTINCT team_id, person, date_trunc('month', period)::DATE AS month,
        min(month) OVER (PARTITION BY team_id, person) AS cohort
    FROM shift_entries WHERE person <> ''
), cohorts AS (
    SELECT cohort, count(*) AS cohort_size, (SELECT max(month) FROM active) AS last_month
    FROM active WHERE month = cohort GROUP BY cohort
), grid AS (
    SELECT *,
        unnest(generate_series(0, date_diff('month', cohort, last_month)))::INT AS months_since
    FROM cohorts
)
SELECT grid.cohort, months_since, cohort_size, count(person) AS n_active,
    count(person) / cohort_size AS retention
FROM grid LEFT JOIN active
    ON active.cohort = grid.cohort AND month = grid.cohort + to_months(months_since)
GROUP BY grid.cohort, months_since, cohort_size
