SELECT doc_id, team_id, period, generate_subscripts(turnos_por_persona, 1)::INT - 1 AS load_pos,
    unnest(turnos_por_persona).nombre AS person, unnest(turnos_por_persona).turnos AS shifts,
    unnest(list_transform(turnos_por_persona, lambda l: coalesce(l.estilo, ''))) AS tier
FROM schedule_archive
