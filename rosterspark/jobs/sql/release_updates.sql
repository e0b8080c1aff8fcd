-- Walks through each team and month's saves one at a time, carrying what is live.
-- uses: parsed_saves, valid_saves
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT save_id, team_id, period, message, body,
        row_number() OVER (PARTITION BY team_id, period ORDER BY saved_at, save_id) AS turn
    FROM valid_saves
), walk AS (
    SELECT DISTINCT NULL::BIGINT AS save_id, team_id, period, 0::BIGINT AS turn,
        NULL::TEXT AS outcome, 0 AS releases, NULL::BIGINT AS live_save_id, NULL::TEXT AS live_body
    FROM queue
    UNION ALL
    SELECT q.save_id, q.team_id, q.period, q.turn,
        CASE WHEN coalesce(message, '') = '' THEN 'no_message'
            WHEN body = live_body THEN 'unchanged' ELSE 'published' END AS verdict,
        releases + (verdict = 'published')::INT,
        if(verdict = 'published', q.save_id, live_save_id),
        if(verdict = 'published', body, live_body)
    FROM walk w JOIN queue q ON (q.team_id, q.period, q.turn) = (w.team_id, w.period, w.turn + 1)
)
SELECT save_id, p.team_id, w.period, coalesce(outcome, 'failed') AS outcome,
    if(outcome = 'published', releases, NULL) AS release_no, live_save_id
FROM parsed_saves p LEFT JOIN walk w USING (save_id)
