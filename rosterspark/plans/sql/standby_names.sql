-- Every element of every drafted service's standby list.
SELECT service_id, generate_subscripts(standby, 1)::INT - 1 AS standby_pos, team_id, period,
    service_date, unnest(standby) AS person
FROM draft_services
