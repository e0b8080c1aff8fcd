-- Which save each published report shows, without its markup.
-- uses: current_saves
SELECT team_id, period, save_id, title, n_services::INT AS n_services, n_notes::INT AS n_notes,
    n_loads::INT AS n_loads
FROM current_saves
