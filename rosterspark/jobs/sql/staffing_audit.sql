-- uses: current_saves, saved_findings
SELECT team_id, period, service_pos, role, rule, service_date, person
FROM saved_findings SEMI JOIN current_saves USING (save_id)
