-- uses: current_saves
WITH filed AS (
    SELECT * FROM schedule_archive QUALIFY doc_id = max(doc_id) OVER (PARTITION BY team_id, period)
)
SELECT team_id, period,
    CASE WHEN save_id IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS action,
    doc_id, save_id, if(save_id IS NULL, meta.verso, motto) AS motto,
    coalesce(n_services, len(dias), 0)::INT AS n_services
FROM filed FULL JOIN current_saves USING (team_id, period)
