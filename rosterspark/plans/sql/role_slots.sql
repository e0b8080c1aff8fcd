-- uses: archived_services, roles
SELECT doc_id, team_id, period, service_pos, role_pos, role, role_label, role_style,
    nullif(service.asignados[role], '') AS person, coalesce(person, '—') AS display_name
FROM archived_services, roles
