-- Every error of every save, apart from the line and column of a syntax error.
-- uses: parsed_saves, faulty_fields
WITH disallowed AS (
    SELECT save_id, 'meta.mes' AS path FROM parsed_saves WHERE mes IS NOT NULL AND month_no IS NULL
    UNION ALL
    SELECT save_id, 'meta.anio' FROM parsed_saves WHERE anio NOT BETWEEN 1900 AND 2999
), errors AS (
    FROM faulty_fields
    UNION ALL
    SELECT *, 'invalid_period' FROM disallowed ANTI JOIN faulty_fields USING (save_id, path)
    UNION ALL
    SELECT save_id, '$', error_code FROM parsed_saves WHERE error_code = 'malformed_json'
)
SELECT save_id, team_id, source_file, path, code FROM errors JOIN parsed_saves USING (save_id)
