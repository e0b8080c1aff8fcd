-- What each document's block of loads shows, without its markup.
-- uses: declared_loads
SELECT doc_id, team_id, period, count(load_pos)::INT AS n_loads,
    coalesce(
        string_agg(concat(person, '|', shifts, '|' || nullif(tier, '')), chr(10) ORDER BY load_pos)
        FILTER (load_pos IS NOT NULL), '') AS shown
FROM schedule_archive LEFT JOIN declared_loads USING (doc_id, team_id, period)
GROUP BY ALL
