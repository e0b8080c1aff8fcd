-- A spell starts where the day before is free, and ends at the next end whose day after is free.
WITH ranges AS (
    SELECT DISTINCT * FROM absences WHERE person <> '' AND from_date <= to_date
), starts AS (
    SELECT team_id, person, from_date FROM ranges r
    ANTI JOIN ranges o ON o.team_id = r.team_id AND o.person = r.person
        AND r.from_date - 1 BETWEEN o.from_date AND o.to_date
), ends AS (
    SELECT team_id, person, to_date FROM ranges r
    ANTI JOIN ranges o ON o.team_id = r.team_id AND o.person = r.person
        AND r.to_date + 1 BETWEEN o.from_date AND o.to_date
), spells AS (
    SELECT team_id, person, from_date, min(to_date) AS to_date
    FROM starts JOIN ends USING (team_id, person) WHERE to_date >= from_date GROUP BY ALL
)
SELECT team_id, person, s.from_date, s.to_date, (s.to_date - s.from_date + 1)::INT AS n_days,
    count(*) AS n_absences
FROM spells s JOIN ranges r USING (team_id, person)
WHERE r.from_date BETWEEN s.from_date AND s.to_date
GROUP BY ALL
