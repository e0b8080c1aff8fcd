-- uses: archived_services, month_names, roles
WITH notes AS (
    SELECT doc_id, unnest(notas) AS note,
        format('notas[{}]', generate_subscripts(notas, 1) - 1) AS path
    FROM schedule_archive
), loads AS (
    SELECT doc_id, unnest(turnos_por_persona) AS item,
        format('turnos_por_persona[{}]', generate_subscripts(turnos_por_persona, 1) - 1) AS path
    FROM schedule_archive
), services AS (
    SELECT *, format('dias[{}]', service_pos) AS path FROM archived_services
), records AS (
    SELECT doc_id, NULL AS path, false AS absent,
        MAP {'dias': dias IS NULL, 'notas': notas IS NULL,
             'turnos_por_persona': turnos_por_persona IS NULL} AS fields
    FROM schedule_archive
    UNION ALL
    SELECT doc_id, 'meta', meta IS NULL,
        MAP {'mes': meta.mes IS NULL, 'anio': meta.anio IS NULL,
             'horario_domingo': meta.horario_domingo IS NULL,
             'horario_jueves': meta.horario_jueves IS NULL,
             'verso': meta.verso IS NULL, 'ubicacion': meta.ubicacion IS NULL}
    FROM schedule_archive
    UNION ALL
    SELECT doc_id, 'meta.stats', meta.stats IS NULL,
        MAP {'cultos': meta.stats.cultos IS NULL, 'servidores': meta.stats.servidores IS NULL,
             'roles': meta.stats.roles IS NULL, 'turnos': meta.stats.turnos IS NULL}
    FROM schedule_archive WHERE meta IS NOT NULL
    UNION ALL
    SELECT doc_id, path, service IS NULL,
        MAP {'tipo': service.tipo IS NULL, 'fecha': service.fecha IS NULL,
             'asignados': service.asignados IS NULL}
    FROM services
    UNION ALL
    SELECT doc_id, path, note IS NULL,
        MAP {'label': note.label IS NULL, 'texto': note.texto IS NULL}
    FROM notes
    UNION ALL
    SELECT doc_id, path, item IS NULL,
        MAP {'nombre': item.nombre IS NULL, 'turnos': item.turnos IS NULL}
    FROM loads
), found AS (
    SELECT doc_id, path, 'required_field' AS code, 'error' AS severity FROM records WHERE absent
    UNION ALL
    SELECT doc_id, concat_ws('.', path, field.key), 'required_field', 'error'
    FROM (SELECT *, unnest(map_entries(fields)) AS field FROM records)
    WHERE field.value AND NOT absent
    UNION ALL
    SELECT doc_id, 'meta.mes', 'invalid_period', 'error'
    FROM schedule_archive WHERE lower(meta.mes) NOT IN (SELECT month_name FROM month_names)
    UNION ALL
    SELECT doc_id, 'meta.anio', 'invalid_period', 'error'
    FROM schedule_archive WHERE meta.anio NOT BETWEEN 1900 AND 2999
    UNION ALL
    SELECT doc_id, 'period', 'duplicate_period', 'error'
    FROM schedule_archive QUALIFY count(*) OVER (PARTITION BY team_id, period) > 1
    UNION ALL
    SELECT doc_id, path || '.tipo', 'unknown_day_type', 'warning'
    FROM services WHERE service.tipo NOT IN ('domingo', 'jueves')
    UNION ALL
    SELECT doc_id, path || '.fecha', 'invalid_date', 'warning'
    FROM services WHERE service.fecha IS NOT NULL AND service_date IS NULL
    UNION ALL
    SELECT doc_id, path || '.asignados.' || role, 'unknown_role', 'warning'
    FROM (SELECT doc_id, path, unnest(map_keys(service.asignados)) AS role FROM services)
    ANTI JOIN roles USING (role)
)
SELECT doc_id, team_id, period, path, code, severity FROM found JOIN schedule_archive USING (doc_id)
