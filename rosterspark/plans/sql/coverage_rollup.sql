-- uses: drafted_slots
SELECT CASE grouping(team_id, period, role) WHEN 1 THEN 'team_month' WHEN 2 THEN 'team_role'
        WHEN 3 THEN 'team' WHEN 4 THEN 'month_role' WHEN 5 THEN 'month' ELSE 'total' END AS level,
    team_id, period, role, count(*) AS n_slots, count(*) FILTER (NOT vacant) AS n_filled,
    count(*) FILTER (vacant) AS n_vacant, n_filled / n_slots AS fill_rate
FROM drafted_slots
GROUP BY GROUPING SETS ((team_id, period), (team_id, role), (team_id), (period, role), (period), ())
HAVING count(*) > 0
