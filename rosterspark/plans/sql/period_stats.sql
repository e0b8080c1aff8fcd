-- uses: role_slots
SELECT doc_id, team_id, period, count(DISTINCT service_pos) AS n_services,
    count(DISTINCT person) AS n_people, count(DISTINCT role) AS n_roles, count(person) AS n_shifts
FROM schedule_archive LEFT JOIN role_slots USING (doc_id, team_id, period)
GROUP BY ALL
