WITH loads AS (
    SELECT team_id, role, person, count(*) AS shifts,
        sum(count(*)) OVER (PARTITION BY team_id, role) AS total,
        sum(count(*)) OVER (PARTITION BY team_id, role ORDER BY count(*) DESC, person) AS so_far
    FROM shift_entries WHERE person <> '' GROUP BY team_id, role, person
)
SELECT team_id, role, sum(shifts)::BIGINT AS n_shifts, count(*) AS n_people,
    first(person ORDER BY shifts DESC, person) AS top_person,
    max(shifts) / sum(shifts) AS top_share,
    count(*) FILTER (2 * so_far < total) + 1 AS people_for_half
FROM loads GROUP BY ALL
