-- uses: dated_shifts, trained_standby
SELECT DISTINCT notice_id, entry_id, team_id, person, service_date, role, replacement,
    (SELECT arg_min(candidate, standby_pos) FROM trained_standby o
     WHERE o.entry_id = s.entry_id AND candidate <> o.person) AS suggestion,
    coalesce(replacement, '') = '' AND reported_at::DATE >= service_date - 1 AS urgent
FROM dropouts JOIN dated_shifts s USING (team_id, person, service_date)
