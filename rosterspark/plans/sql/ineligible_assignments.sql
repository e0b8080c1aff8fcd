SELECT entry_id, team_id, period, service_date, role, person
FROM shift_entries SEMI JOIN restrictions USING (team_id, person, role)
WHERE person <> ''
