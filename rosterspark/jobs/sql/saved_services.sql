-- The services of every valid save.
-- uses: valid_saves, saved_values
SELECT save_id, team_id, period, pos AS service_pos,
    CASE WHEN regexp_full_match(text, '[0-9]{1,2}')
        THEN try_cast(strftime(period, '%Y-%m-') || text AS DATE) END AS service_date
FROM valid_saves JOIN saved_values USING (save_id)
WHERE field = 'dias[].fecha'
