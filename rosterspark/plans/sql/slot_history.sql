-- uses: valid_saves, saved_shifts
WITH saves AS (
    SELECT save_id, saved_at, row_number() OVER in_turn AS turn,
        lead(save_id) OVER in_turn AS next_id, lead(saved_at) OVER in_turn AS next_at
    FROM valid_saves
    WINDOW in_turn AS (PARTITION BY team_id, period ORDER BY saved_at, save_id)
), held AS (
    SELECT *, turn - row_number() OVER (
        PARTITION BY team_id, period, service_pos, role, person ORDER BY turn) AS run
    FROM saved_shifts JOIN saves USING (save_id)
)
SELECT team_id, period, service_pos, role, first(save_id ORDER BY turn) AS from_save_id, person,
    min(saved_at) AS valid_from, last(next_id ORDER BY turn) AS to_save_id,
    last(next_at ORDER BY turn) AS valid_to
FROM held
GROUP BY team_id, period, service_pos, role, person, run
