-- uses: archived_services
SELECT doc_id, team_id, period, service_pos, service_date, service.tipo AS day_type,
    service.fecha AS day_text, is_sunday, day_label, start_time
FROM archived_services
