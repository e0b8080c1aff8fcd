-- Each person's last answer for each date.
SELECT team_id, person, service_date, answer_id, available
FROM survey_answers
WHERE person <> '' AND service_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY team_id, person, service_date ORDER BY answered_at DESC, answer_id DESC) = 1
