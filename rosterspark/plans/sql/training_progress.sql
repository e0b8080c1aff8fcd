SELECT team_id, person, r.role, count(*) FILTER (e.role <> r.role) AS other_shifts,
    count(DISTINCT e.role) FILTER (e.role <> r.role) AS other_roles,
    count(DISTINCT period) FILTER (e.role <> r.role) AS n_months,
    max(service_date) FILTER (e.role <> r.role) AS last_date,
    count(*) FILTER (e.role = r.role) AS restricted_shifts
FROM (SELECT DISTINCT * FROM restrictions WHERE person <> '' AND role <> '') r
LEFT JOIN shift_entries e USING (team_id, person)
GROUP BY ALL
