WITH dates AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', period), last_day(period), INTERVAL 1 DAY))::DATE AS service_date
    FROM roster_drafts
)
SELECT draft_id, team_id, period, service_date,
    (row_number() OVER (PARTITION BY draft_id ORDER BY service_date) - 1)::INT AS service_pos,
    strftime(service_date, '%d') AS day_text, isodow(service_date) = 7 AS is_sunday,
    if(is_sunday, 'domingo', 'jueves') AS day_type, if(is_sunday, 'Domingo', 'Jueves') AS day_label,
    if(is_sunday, sunday_time, thursday_time) AS start_time
FROM dates WHERE isodow(service_date) IN (4, 7)
