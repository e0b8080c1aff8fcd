-- uses: roles
WITH shifts AS (
    SELECT *, count(*) OVER (PARTITION BY team_id, person, role) AS in_role
    FROM shift_entries JOIN roles USING (role) WHERE person <> ''
)
SELECT team_id, person, count(*) FILTER (role = 'obs') AS n_obs,
    count(*) FILTER (role = 'cam1') AS n_cam1, count(*) FILTER (role = 'cam2') AS n_cam2,
    count(*) FILTER (role = 'proy1') AS n_proy1, count(*) FILTER (role = 'proy2') AS n_proy2,
    count(DISTINCT role)::INT AS n_roles, first(role ORDER BY in_role DESC, role_pos) AS main_role,
    max(in_role) / count(*) AS main_share
FROM shifts GROUP BY ALL
