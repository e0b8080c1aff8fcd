SELECT team_id, service_date, person, count(DISTINCT (service_id, role)) AS n_slots,
    count(DISTINCT service_id) AS n_services,
    string_agg(DISTINCT role, ',' ORDER BY role) AS role_list
FROM shift_entries
WHERE person <> '' AND service_date IS NOT NULL
GROUP BY ALL HAVING n_slots >= 2
