-- For every dated shift, each name on its service's standby list that may take the role.
-- uses: standby_names
SELECT entry_id, e.team_id, e.period, e.service_date, e.role, e.person, standby_pos,
    n.person AS candidate
FROM shift_entries e JOIN standby_names n USING (service_id)
ANTI JOIN restrictions r ON r.team_id = e.team_id AND r.person = n.person AND r.role = e.role
WHERE e.person <> '' AND e.service_date IS NOT NULL AND n.person <> ''
