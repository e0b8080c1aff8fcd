-- The five slots of every drafted service, and whether any entry fills them.
-- uses: roles
SELECT service_id, role, team_id, period, service_date, NOT EXISTS (
    FROM shift_entries e WHERE e.service_id = s.service_id AND e.role = r.role AND person <> ''
) AS vacant
FROM draft_services s, roles r
