-- uses: trained_standby
SELECT * FROM trained_standby o
SEMI JOIN dropouts USING (team_id, person, service_date)
ANTI JOIN dropouts d
    ON d.team_id = o.team_id AND d.person = o.candidate AND d.service_date = o.service_date
