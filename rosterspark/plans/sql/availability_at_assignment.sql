WITH compared AS (
    SELECT entry_id, team_id, person, service_date,
        first({'id': answer_id, 'yes': available} ORDER BY answered_at DESC, answer_id DESC)
            FILTER (received_at <= entered_at) AS known,
        first({'id': answer_id, 'yes': available} ORDER BY answered_at DESC, answer_id DESC)
            AS final
    FROM shift_entries LEFT JOIN survey_answers USING (team_id, person, service_date)
    WHERE person <> '' AND service_date IS NOT NULL GROUP BY ALL
)
SELECT entry_id, team_id, person, service_date, known.id AS known_answer_id,
    final.id AS final_answer_id,
    CASE WHEN known.yes AND final.yes THEN 'confirmed' WHEN known.yes THEN 'withdrawn'
        WHEN final.yes THEN 'confirmed_later' ELSE 'unconfirmed' END AS status
FROM compared
