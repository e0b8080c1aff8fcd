-- Every element of every archived document's list of services.
SELECT doc_id, team_id, period, service_pos, service,
    coalesce(service.tipo = 'domingo', false) AS is_sunday,
    if(is_sunday, 'Domingo', 'Jueves') AS day_label,
    if(is_sunday, meta.horario_domingo, meta.horario_jueves) AS start_time,
    CASE WHEN regexp_full_match(service.fecha, '[0-9]{1,2}')
        THEN try_cast(strftime(period, '%Y-%m-') || service.fecha AS DATE) END AS service_date
FROM (
    SELECT *, unnest(dias) AS service, generate_subscripts(dias, 1)::INT - 1 AS service_pos
    FROM schedule_archive
)
