-- The latest valid save of each team and month.
-- uses: valid_saves
SELECT * FROM valid_saves
QUALIFY row_number() OVER (PARTITION BY team_id, period ORDER BY saved_at DESC, save_id DESC) = 1
