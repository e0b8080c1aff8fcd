SELECT doc_id, team_id, period, generate_subscripts(notas, 1)::INT - 1 AS note_pos,
    unnest(notas).label AS label, unnest(notas).texto AS text
FROM schedule_archive
