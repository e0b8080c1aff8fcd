WITH saves AS (
    SELECT *, saved_at > lag(saved_at) OVER (
        PARTITION BY team_id, source_file ORDER BY saved_at, save_id) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT team_id, source_file, saved_at, save_id FROM schedule_files)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY team_id, source_file ORDER BY saved_at, save_id) AS session_no
    FROM saves
)
SELECT team_id, source_file, min(saved_at) AS started_at, max(saved_at) AS ended_at,
    count(*) AS n_saves, last(save_id ORDER BY saved_at, save_id) AS last_save_id
FROM numbered GROUP BY team_id, source_file, session_no
