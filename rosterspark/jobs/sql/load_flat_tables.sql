-- uses: current_saves, saved_services, saved_shifts
SELECT team_id, period, save_id, n_services,
    (SELECT count(*) FROM saved_services s
     WHERE s.save_id = c.save_id AND service_date IS NULL) AS n_undated,
    5 * n_services AS n_slots,
    (SELECT count(*) FROM saved_shifts s WHERE s.save_id = c.save_id) AS n_assignments,
    n_standby, n_notes, n_loads
FROM current_saves c
