-- uses: parsed_saves, saved_values, saved_services, saved_shifts, saved_findings, roles
WITH counted AS (
    SELECT save_id, unnest(['cultos', 'servidores', 'roles', 'turnos']) AS key,
        unnest([n_services, count(DISTINCT person), if(n_services > 0, 5, 0), count(person)]) AS n
    FROM parsed_saves LEFT JOIN saved_shifts USING (save_id) GROUP BY save_id, n_services
), typed_loads AS (
    SELECT save_id, max(text) FILTER (key = 'nombre') AS person,
        try_cast(max(text) FILTER (key = 'turnos') AS BIGINT) AS n
    FROM saved_values
    WHERE field IN ('turnos_por_persona[].nombre', 'turnos_por_persona[].turnos')
    GROUP BY save_id, pos
), found AS (
    SELECT save_id, 'warning' AS kind FROM saved_values
    WHERE field = 'dias[].tipo' AND text NOT IN ('domingo', 'jueves')
        OR field = 'dias[].asignados.*' AND key NOT IN (SELECT role FROM roles)
    UNION ALL
    SELECT save_id, 'warning' FROM saved_services WHERE service_date IS NULL
    UNION ALL
    SELECT save_id, 'total' FROM counted JOIN saved_values USING (save_id, key)
    WHERE field = 'meta.stats.' || key AND try_cast(text AS BIGINT) <> n
    UNION ALL
    SELECT save_id, 'load'
    FROM (FROM typed_loads UNION ALL SELECT save_id, person, -1 FROM saved_shifts)
    WHERE person <> '' GROUP BY save_id, person HAVING sum(n) <> 0
    UNION ALL
    SELECT save_id, if(rule = 'conditional', 'confirm', 'breach') AS kind FROM saved_findings
    GROUP BY save_id, kind, service_pos, role
)
SELECT save_id, team_id, if(error_code IS NULL, period, NULL) AS period,
    CASE WHEN error_code IS NOT NULL THEN 'blocked' WHEN count(kind) = 0 THEN 'ready'
        ELSE 'review' END AS verdict,
    if(error_code IS NULL, count(*) FILTER (kind = 'warning'), NULL) AS n_warnings,
    if(error_code IS NULL, count(*) FILTER (kind = 'total'), NULL) AS n_wrong_totals,
    if(error_code IS NULL, count(*) FILTER (kind = 'load'), NULL) AS n_wrong_loads,
    if(error_code IS NULL, count(*) FILTER (kind = 'breach'), NULL) AS n_breaches,
    if(error_code IS NULL, count(*) FILTER (kind = 'confirm'), NULL) AS n_to_confirm
FROM parsed_saves p LEFT JOIN found USING (save_id)
GROUP BY save_id, team_id, p.period, error_code
