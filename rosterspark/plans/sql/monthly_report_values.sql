-- What each sound document's page shows, without its markup.
-- uses: period_headers, service_card_values, period_notes, declared_loads, validate_schedules
SELECT doc_id, team_id, period, title, concat_ws(
    '|', title, motto, n_services, n_people, n_roles, n_shifts,
    (SELECT string_agg(shown, '|' ORDER BY service_pos)
     FROM service_card_values c WHERE c.doc_id = h.doc_id),
    (SELECT string_agg(label || '|' || text, '|' ORDER BY note_pos)
     FROM period_notes n WHERE n.doc_id = h.doc_id),
    (SELECT string_agg(person || '|' || shifts, '|' ORDER BY load_pos)
     FROM declared_loads l WHERE l.doc_id = h.doc_id),
    location
) AS shown
FROM period_headers h
WHERE doc_id NOT IN (SELECT doc_id FROM validate_schedules WHERE severity = 'error')
