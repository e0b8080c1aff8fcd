-- What a site holds after two releases, apart from the freely named paths.
-- uses: valid_saves
WITH releasable AS (
    SELECT team_id, period, received_at,
        {'saved_at': saved_at, 'save_id': save_id, 'message': message, 'title': title, 'body': body}
            AS save
    FROM valid_saves WHERE message <> ''
), runs AS (
    SELECT team_id, period, max(save) AS late,
        max(save) FILTER (received_at < TIMESTAMP '2025-12-29') AS early
    FROM releasable GROUP BY ALL
), pages AS (
    SELECT team_id, period, if(early.body = late.body, early, late) AS written,
        CASE WHEN early IS NULL THEN 'created' WHEN early.body = late.body THEN 'untouched'
            ELSE 'updated' END AS action
    FROM runs
)
SELECT team_id, period, written.save_id, written.message, written.title, action,
    written = max(written) OVER (PARTITION BY team_id) AS is_home,
    sha256(written.body) AS document_sha256
FROM pages
