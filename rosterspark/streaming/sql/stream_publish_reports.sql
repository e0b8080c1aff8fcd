-- uses: current_saves, valid_saves, saved_shifts
SELECT team_id, period, save_id, title,
    (SELECT count(*) FROM saved_shifts s WHERE s.save_id = c.save_id) AS n_shifts,
    (SELECT count(*) FROM valid_saves v
     WHERE v.team_id = c.team_id AND v.period = c.period) AS n_saves
FROM current_saves c
