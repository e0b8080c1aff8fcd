-- uses: valid_saves, saved_values, declared_fields
WITH steps AS (
    SELECT team_id, period, save_id,
        lag(save_id) OVER (PARTITION BY team_id, period ORDER BY saved_at, save_id)
            AS previous_save_id
    FROM valid_saves
    QUALIFY previous_save_id IS NOT NULL
), plain AS (
    SELECT save_id AS held_by,
        if(field LIKE '%*', concat('dias[', pos, '].asignados.', key), path[3:]) AS path,
        if(expected = 'integer', try_cast(text AS BIGINT)::VARCHAR, text) AS value
    FROM saved_values JOIN declared_fields USING (field)
    WHERE expected IN ('text', 'integer')
)
SELECT steps.*, path,
    max(value) FILTER (held_by = previous_save_id) AS old_value,
    max(value) FILTER (held_by = save_id) AS new_value
FROM steps, unnest([save_id, previous_save_id]) AS sides(held_by) JOIN plain USING (held_by)
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
