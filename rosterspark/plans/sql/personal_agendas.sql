-- uses: standby_names
WITH items AS (
    SELECT team_id, period, person, service_date || ' ' || role AS item, true AS is_duty
    FROM shift_entries
    UNION
    SELECT team_id, period, person, service_date || ' standby', false FROM standby_names
)
SELECT team_id, period, person, count(*) FILTER (is_duty) AS n_duties,
    count(*) FILTER (NOT is_duty) AS n_standby, string_agg(item, '; ' ORDER BY item) AS agenda
FROM items WHERE person <> '' AND item IS NOT NULL GROUP BY ALL
