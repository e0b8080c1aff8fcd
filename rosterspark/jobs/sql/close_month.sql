-- Hands each slot on one notice at a time, remembering everybody who has had it.
-- uses: drafted_shifts, latest_notices
WITH RECURSIVE walk AS (
    SELECT entry_id, draft_id, d.team_id, d.period, s.service_date, person AS planned_person,
        [person] AS chain, person AS holder
    FROM drafted_shifts JOIN draft_services s USING (service_id) JOIN roster_drafts d USING (draft_id)
    UNION ALL
    SELECT entry_id, draft_id, team_id, period, service_date, planned_person,
        list_append(chain, replacement),
        if(list_contains(chain, replacement), NULL, nullif(replacement, ''))
    FROM walk JOIN latest_notices USING (team_id, service_date)
    WHERE person = holder
), concerned AS (
    SELECT *, unnest(list_distinct([planned_person, holder])) AS person
    FROM (FROM walk QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY entry_id))
)
SELECT draft_id, team_id, period, person,
    count(*) FILTER (person = planned_person) AS planned,
    count(*) FILTER (person IS DISTINCT FROM holder) AS given_up,
    count(*) FILTER (holder IS NULL) AS left_vacant,
    count(*) FILTER (person <> planned_person) AS taken_over,
    count(*) FILTER (person = holder) AS served
FROM concerned GROUP BY ALL
