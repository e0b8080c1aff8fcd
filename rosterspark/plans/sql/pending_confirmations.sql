-- uses: dated_shifts
SELECT entry_id, team_id, period, service_date, role, person, department,
    if(count(posted_at) > 0, 'conflict', 'to_confirm') AS status
FROM dated_shifts
JOIN conditional_members USING (team_id, person)
LEFT JOIN commitments USING (team_id, person, service_date, department)
WHERE department IS NOT NULL
GROUP BY ALL
