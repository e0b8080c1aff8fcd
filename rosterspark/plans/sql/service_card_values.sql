-- What each service's card shows, without its markup.
-- uses: service_days, role_slots, standby_lists
SELECT doc_id, team_id, period, service_pos, concat(
    day_label, '|', start_time, '|', day_text,
    (SELECT string_agg(concat('|', role_label, '|', display_name), '' ORDER BY role_pos)
     FROM role_slots r WHERE r.doc_id = d.doc_id AND r.service_pos = d.service_pos),
    (SELECT string_agg(concat('|', person), '' ORDER BY standby_pos)
     FROM standby_lists s WHERE s.doc_id = d.doc_id AND s.service_pos = d.service_pos)
) AS shown
FROM service_days d
