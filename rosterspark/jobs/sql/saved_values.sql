-- Every JSON value of every well-formed save. A repeated key keeps its last value.
WITH well_formed AS MATERIALIZED (
    SELECT DISTINCT save_id, body
    FROM schedule_files
    WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
        -- DuckDB lets stray commas, NaN and Infinity through; strict JSON does not.
        AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
)
SELECT save_id, fullkey AS path,
    regexp_replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'),
                   '^dias\[\]\.asignados\..*', 'dias[].asignados.*') AS field,
    try_cast(regexp_extract(fullkey, '\[(\d+)\]', 1) AS INT) AS pos,
    key, replace(type, 'UBIGINT', 'BIGINT') AS kind, atom ->> '$' AS text
FROM well_formed, json_tree(body)
QUALIFY row_number() OVER (PARTITION BY save_id, fullkey ORDER BY id DESC) = 1
