-- uses: period_headers, period_stats, declared_loads, role_slots
WITH personal AS (
    SELECT doc_id, team_id, period, person, coalesce(shifts, 0) AS declared, 0 AS derived
    FROM declared_loads
    UNION ALL
    SELECT doc_id, team_id, period, person, 0, 1 FROM role_slots
), figures AS (
    SELECT doc_id, team_id, period,
        unnest(['n_services', 'n_people', 'n_roles', 'n_shifts']) AS metric, NULL::TEXT AS person,
        unnest([h.n_services, h.n_people, h.n_roles, h.n_shifts]) AS declared,
        unnest([s.n_services, s.n_people, s.n_roles, s.n_shifts]) AS derived
    FROM period_headers h JOIN period_stats s USING (doc_id, team_id, period)
    UNION ALL
    SELECT doc_id, team_id, period, 'shifts', person, sum(declared)::BIGINT, sum(derived)::BIGINT
    FROM personal WHERE person <> '' GROUP BY ALL
)
SELECT * FROM figures WHERE declared IS DISTINCT FROM derived
