-- uses: standby_names, latest_answers
WITH checked AS (
    SELECT service_id, standby_pos, team_id, service_date, person, CASE
        WHEN coalesce(person, '') = '' THEN 'blank'
        WHEN standby_pos > min(standby_pos) OVER (PARTITION BY service_id, person) THEN 'repeated'
        WHEN EXISTS (FROM shift_entries e WHERE e.team_id = n.team_id AND e.person = n.person
                     AND e.service_date = n.service_date) THEN 'assigned'
        WHEN EXISTS (FROM absences a WHERE a.team_id = n.team_id AND a.person = n.person
                     AND n.service_date BETWEEN from_date AND to_date) THEN 'absent'
        WHEN EXISTS (FROM commitments c WHERE c.team_id = n.team_id AND c.person = n.person
                     AND c.service_date = n.service_date AND department = 'children')
            THEN 'committed'
        WHEN available IS NOT TRUE THEN 'unavailable' END AS problem
    FROM standby_names n LEFT JOIN latest_answers USING (team_id, person, service_date)
    WHERE service_date IS NOT NULL
)
SELECT * FROM checked WHERE problem IS NOT NULL
