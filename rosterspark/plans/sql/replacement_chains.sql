-- Walks each chain one notice at a time, remembering everybody on it.
-- uses: dated_shifts, latest_notices
WITH RECURSIVE walk AS (
    SELECT entry_id, team_id, service_date, [person] AS chain, nullif(replacement, '') AS named
    FROM dated_shifts JOIN latest_notices USING (team_id, person, service_date)
    UNION ALL
    SELECT entry_id, team_id, service_date, list_append(chain, named), nullif(replacement, '')
    FROM walk JOIN latest_notices USING (team_id, service_date)
    WHERE person = named AND NOT list_contains(chain, named)
), ends AS (
    SELECT entry_id, chain, named FROM walk
    QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY entry_id)
)
SELECT entry_id, team_id, service_date, role, person,
    CASE WHEN named IS NULL THEN 'vacant' WHEN list_contains(chain, named) THEN 'cycle'
        ELSE 'covered' END AS outcome,
    if(outcome = 'covered', named, NULL) AS final_person,
    (len(chain) - (outcome <> 'covered')::INT)::INT AS hops
FROM dated_shifts JOIN ends USING (entry_id)
