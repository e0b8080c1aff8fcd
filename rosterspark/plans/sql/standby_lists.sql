-- uses: archived_services
SELECT doc_id, team_id, period, service_pos,
    generate_subscripts(service.disponibles, 1)::INT - 1 AS standby_pos,
    unnest(service.disponibles) AS person
FROM archived_services
