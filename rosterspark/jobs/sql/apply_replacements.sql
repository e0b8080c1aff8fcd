-- uses: latest_notices
SELECT entry_id, team_id, service_date, role, e.person AS planned_person, notice_id,
    CASE WHEN notice_id IS NULL THEN 'kept'
        WHEN replacement <> '' AND replacement <> e.person THEN 'replaced'
        ELSE 'vacated' END AS status,
    CASE status WHEN 'kept' THEN e.person WHEN 'replaced' THEN replacement END AS person
FROM shift_entries e LEFT JOIN latest_notices USING (team_id, person, service_date)
WHERE e.person <> ''
