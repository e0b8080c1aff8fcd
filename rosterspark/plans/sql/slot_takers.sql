-- Each slot with every spare person who may take it.
-- uses: drafted_slots, spare_people
SELECT service_id, role, vacant, person
FROM drafted_slots JOIN spare_people USING (service_id, team_id)
ANTI JOIN restrictions USING (team_id, person, role)
