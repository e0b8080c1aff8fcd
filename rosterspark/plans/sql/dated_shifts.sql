-- Entries that name somebody on a known date.
SELECT entry_id, team_id, period, service_date, role, person
FROM shift_entries
WHERE person <> '' AND service_date IS NOT NULL
