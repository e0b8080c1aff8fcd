SELECT team_id, answered_at::DATE AS answer_day, count(*) FILTER (NOT late) AS n_answers,
    count(*) FILTER (NOT late AND available) AS n_yes, count(*) FILTER (late) AS n_late
FROM (SELECT DISTINCT *, received_at > answered_at + INTERVAL 48 HOUR AS late FROM survey_answers)
GROUP BY ALL
