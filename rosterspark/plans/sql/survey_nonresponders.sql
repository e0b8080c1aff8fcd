WITH due AS (
    SELECT DISTINCT team_id, date_trunc('month', period)::DATE AS month, person
    FROM roster_drafts JOIN team_members USING (team_id)
    WHERE person <> '' AND (joined_on IS NULL OR joined_on <= last_day(period))
        AND (left_on IS NULL OR left_on >= date_trunc('month', period))
), answered AS (
    SELECT DISTINCT team_id, date_trunc('month', service_date)::DATE AS month, person
    FROM survey_answers WHERE available IS NOT NULL
)
SELECT *, (SELECT max(a.month) FROM answered a
           WHERE a.team_id = d.team_id AND a.person = d.person AND a.month < d.month)
    AS last_answered_month
FROM (FROM due EXCEPT FROM answered) d
