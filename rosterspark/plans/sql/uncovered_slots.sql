-- uses: drafted_slots, spare_people, slot_takers
SELECT service_id, role, team_id, service_date, vacant,
    (SELECT count(*)::INT FROM spare_people p WHERE p.service_id = s.service_id) AS n_spare
FROM drafted_slots s ANTI JOIN slot_takers USING (service_id, role)
