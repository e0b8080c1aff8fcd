-- How many vacancies can be filled at once, without saying by whom. By Hall's theorem, as many
-- stay open as the largest shortfall of takers in any set of vacant roles.
-- uses: drafted_slots, slot_takers, roles
WITH subsets AS (
    SELECT service_id, team_id, subset, count(DISTINCT role) AS n_roles,
        count(DISTINCT person) AS n_takers
    FROM drafted_slots JOIN roles USING (role)
    JOIN range(32) AS all_sets(subset) ON subset & (1 << role_pos) > 0
    LEFT JOIN slot_takers USING (service_id, role, vacant)
    WHERE vacant GROUP BY ALL
)
SELECT service_id, team_id, max(n_roles)::INT AS n_vacant,
    (max(n_roles) - greatest(max(n_roles - n_takers), 0))::INT AS n_fillable
FROM subsets GROUP BY ALL
