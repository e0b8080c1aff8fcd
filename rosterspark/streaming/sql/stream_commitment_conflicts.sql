WITH posted AS (
    SELECT team_id, person, service_date, min(posted_at) AS posted_at
    FROM commitments WHERE department = 'children' GROUP BY ALL
)
SELECT entry_id, team_id, person, service_date, role, posted_at,
    greatest(posted_at, entered_at) AS arose_at,
    if(posted_at > entered_at, 'commitment', 'assignment') AS caused_by
FROM shift_entries JOIN posted USING (team_id, person, service_date)
WHERE person <> ''
