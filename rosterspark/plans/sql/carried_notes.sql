WITH seen AS (
    SELECT DISTINCT team_id, unnest(notes).label AS label, unnest(notes).text AS text,
        date_trunc('month', period)::DATE AS month
    FROM roster_drafts
), runs AS (
    SELECT *, month - to_months(
        row_number() OVER (PARTITION BY team_id, label, text ORDER BY month)::INT) AS run
    FROM seen WHERE label IS NOT NULL AND text <> ''
)
SELECT team_id, label, text, min(month) AS first_period, max(month) AS last_period,
    count(*)::INT AS n_months
FROM runs GROUP BY team_id, label, text, run HAVING count(*) >= 2
