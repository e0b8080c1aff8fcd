-- uses: trained_standby
SELECT t.entry_id, t.team_id, t.period, t.service_date, t.role, t.person,
    min(standby_pos) AS standby_pos, candidate
FROM trained_standby t JOIN shift_entries own USING (entry_id)
ANTI JOIN shift_entries crew ON crew.service_id = own.service_id AND crew.person = candidate
ANTI JOIN shift_entries busy ON busy.team_id = t.team_id AND busy.service_date = t.service_date
    AND busy.person = candidate
GROUP BY ALL
