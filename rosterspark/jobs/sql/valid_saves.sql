-- uses: parsed_saves
SELECT * FROM parsed_saves WHERE error_code IS NULL
