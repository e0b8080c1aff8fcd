SELECT doc_id, team_id, period, meta.mes || ' ' || meta.anio AS title,
    meta.horario_domingo AS sunday_time, meta.horario_jueves AS thursday_time,
    meta.verso AS motto, meta.ubicacion AS location,
    meta.stats.cultos AS n_services, meta.stats.servidores AS n_people,
    meta.stats.roles AS n_roles, meta.stats.turnos AS n_shifts
FROM schedule_archive
