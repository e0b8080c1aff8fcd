-- Every staffing rule that a shift of any valid save trips.
-- uses: saved_shifts, latest_answers
WITH dated AS (
    SELECT * FROM saved_shifts WHERE service_date IS NOT NULL
)
SELECT *, 'ineligible' AS rule FROM saved_shifts SEMI JOIN restrictions USING (team_id, person, role)
UNION ALL
SELECT *, 'commitment' FROM dated
SEMI JOIN (FROM commitments WHERE department = 'children') USING (team_id, person, service_date)
UNION ALL
SELECT *, 'unavailable' FROM dated
ANTI JOIN (FROM latest_answers WHERE available) USING (team_id, person, service_date)
UNION ALL
SELECT *, 'absent' FROM dated d SEMI JOIN absences a ON a.team_id = d.team_id
    AND a.person = d.person AND service_date BETWEEN from_date AND to_date
UNION ALL
SELECT *, 'conditional' FROM dated
SEMI JOIN (FROM conditional_members WHERE department IS NOT NULL) USING (team_id, person)
