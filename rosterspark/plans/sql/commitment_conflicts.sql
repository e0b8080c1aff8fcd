-- uses: dated_shifts
SELECT * FROM dated_shifts
SEMI JOIN (FROM commitments WHERE department = 'children') USING (team_id, person, service_date)
