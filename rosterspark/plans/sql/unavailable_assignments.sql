-- uses: dated_shifts, latest_answers
SELECT entry_id, team_id, period, service_date, role, person,
    CASE WHEN answer_id IS NULL THEN 'no_answer' WHEN available IS NULL THEN 'blank'
        ELSE 'declined' END AS reason
FROM dated_shifts LEFT JOIN latest_answers USING (team_id, person, service_date)
WHERE available IS NOT TRUE
