-- Each draft's services and notes as compact JSON, without the whole document.
-- uses: drafted_shifts
WITH crews AS (
    SELECT service_id,
        to_json(map(list(role ORDER BY role_pos), list(person ORDER BY role_pos))) AS crew
    FROM drafted_shifts GROUP BY ALL
), services AS (
    SELECT draft_id, to_json(list({
        'tipo': coalesce(day_type, ''),
        'fecha': coalesce(strftime(service_date, '%d'), ''),
        'asignados': coalesce(crew, '{}'),
        'disponibles': list_filter(coalesce(standby, []), lambda name: name IS NOT NULL)
    } ORDER BY service_pos, service_id)) AS listed
    FROM draft_services LEFT JOIN crews USING (service_id) GROUP BY ALL
)
SELECT draft_id, team_id, period, coalesce(listed, '[]')::TEXT AS dias,
    to_json(list_transform(coalesce(notes, []),
        lambda n: {'label': coalesce(n.label, ''), 'texto': coalesce(n.text, '')}))::TEXT AS notas
FROM roster_drafts LEFT JOIN services USING (draft_id)
