-- uses: latest_notices
WITH RECURSIVE handovers AS (
    SELECT * FROM latest_notices WHERE replacement <> '' AND replacement <> person
), people AS MATERIALIZED (
    SELECT team_id, person, sum(given)::BIGINT AS covers_given, sum(asked)::BIGINT AS covers_asked,
        count(*) OVER (PARTITION BY team_id) AS n
    FROM (SELECT team_id, person, 0 AS given, 1 AS asked FROM handovers
          UNION ALL SELECT team_id, replacement, 1, 0 FROM handovers)
    GROUP BY team_id, person
), shares AS MATERIALIZED (
    SELECT team_id, person, replacement AS receiver, 0.85 / covers_asked AS share
    FROM handovers JOIN people USING (team_id, person)
    UNION ALL
    SELECT team_id, giver.person, receiver.person, if(giver.covers_asked = 0, 1, 0.15) / giver.n
    FROM people giver JOIN people receiver USING (team_id)
), scores AS (
    SELECT 0 AS iteration, team_id, person, 1 / n AS score FROM people
    UNION ALL
    SELECT iteration + 1, team_id, receiver, sum(score * share)
    FROM scores JOIN shares USING (team_id, person) WHERE iteration < 20 GROUP BY ALL
)
SELECT team_id, person, covers_given, covers_asked, score
FROM people JOIN scores USING (team_id, person) WHERE iteration = 20
