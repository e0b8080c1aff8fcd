-- uses: dated_shifts
SELECT * FROM dated_shifts s
SEMI JOIN absences a
    ON a.team_id = s.team_id AND a.person = s.person AND service_date BETWEEN from_date AND to_date
