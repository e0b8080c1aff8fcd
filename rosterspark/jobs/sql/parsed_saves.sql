-- Each distinct save with the reason why it is invalid, or with its period and header.
-- uses: saved_values, faulty_fields, month_names
WITH headers AS (
    SELECT save_id,
        max(text) FILTER (field = 'meta.mes') AS mes,
        try_cast(max(text) FILTER (field = 'meta.anio') AS BIGINT) AS anio,
        max(text) FILTER (field = 'meta.verso') AS motto,
        try_cast(max(text) FILTER (field = 'meta.stats.turnos') AS BIGINT) AS declared_shifts,
        count(*) FILTER (field = 'dias[]') AS n_services,
        count(*) FILTER (field = 'dias[].disponibles[]') AS n_standby,
        count(*) FILTER (field = 'notas[]') AS n_notes,
        count(*) FILTER (field = 'turnos_por_persona[]') AS n_loads
    FROM saved_values GROUP BY save_id
)
SELECT *, mes || ' ' || anio AS title,
    CASE WHEN n_services IS NULL THEN 'malformed_json'
        WHEN save_id IN (SELECT save_id FROM faulty_fields) THEN 'required_field'
        WHEN month_no IS NULL OR anio NOT BETWEEN 1900 AND 2999 THEN 'invalid_period'
        END AS error_code,
    CASE WHEN anio BETWEEN 1900 AND 2999 THEN make_date(anio, month_no, 1) END AS period
FROM (SELECT DISTINCT * FROM schedule_files)
LEFT JOIN headers USING (save_id)
LEFT JOIN month_names ON month_name = lower(mes)
