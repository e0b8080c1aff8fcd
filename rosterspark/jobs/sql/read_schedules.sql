-- uses: parsed_saves, valid_saves
SELECT save_id, p.team_id, p.source_file, p.error_code, v.period, v.motto,
    v.n_services::INT AS n_services, v.declared_shifts
FROM parsed_saves p LEFT JOIN valid_saves v USING (save_id)
