-- uses: latest_answers
SELECT team_id, service_date, person,
    (row_number() OVER (PARTITION BY team_id, service_date ORDER BY person) - 1)::INT AS standby_pos
FROM latest_answers l
SEMI JOIN draft_services USING (team_id, service_date)
ANTI JOIN shift_entries USING (team_id, person, service_date)
ANTI JOIN (FROM commitments WHERE department = 'children') USING (team_id, person, service_date)
ANTI JOIN absences a ON a.team_id = l.team_id AND a.person = l.person
    AND l.service_date BETWEEN from_date AND to_date
WHERE available
