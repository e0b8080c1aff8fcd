-- The fields of well-formed saves that are missing, null or of a wrong type.
-- uses: saved_values, declared_fields
SELECT save_id, path[3:] AS path, if(kind = 'NULL', 'required_field', 'wrong_type') AS code
FROM saved_values JOIN declared_fields USING (field)
WHERE CASE WHEN kind = 'NULL' THEN required
    WHEN expected = 'text' THEN kind NOT IN ('VARCHAR', 'BIGINT')
    WHEN expected = 'integer'
        THEN kind <> 'BIGINT' AND NOT (kind = 'VARCHAR' AND regexp_full_match(text, '[0-9]+'))
    ELSE kind <> expected END
UNION
SELECT save_id, path[3:], 'required_field'
FROM (
    SELECT save_id, path || '.' || split_part(declared_fields.field, '.', -1) AS path
    FROM saved_values JOIN declared_fields ON saved_values.field = parent AND required
    WHERE kind = 'OBJECT'
) ANTI JOIN saved_values USING (save_id, path)
