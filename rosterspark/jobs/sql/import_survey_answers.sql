-- uses: latest_answers
SELECT team_id, person, service_date, l.answer_id, coalesce(l.available, false) AS available,
    count(DISTINCT a.answer_id) AS n_answers
FROM latest_answers l JOIN survey_answers a USING (team_id, person, service_date)
GROUP BY ALL
