-- uses: valid_saves, current_saves
WITH first_run AS (
    SELECT team_id, period, arg_max(save_id, (saved_at, save_id)) AS first_id
    FROM valid_saves WHERE received_at < TIMESTAMP '2025-12-29' GROUP BY ALL
)
SELECT team_id, period, save_id, title, if(save_id = first_id, 1, 2) AS written_by,
    nullif(first_id, save_id) AS replaced_save_id
FROM current_saves LEFT JOIN first_run USING (team_id, period)
