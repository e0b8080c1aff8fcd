-- uses: drafted_shifts, ineligible_assignments, commitment_conflicts, unavailable_assignments
WITH breaching AS (
    SELECT entry_id FROM ineligible_assignments
    UNION SELECT entry_id FROM commitment_conflicts
    UNION SELECT entry_id FROM unavailable_assignments
), loads AS (
    SELECT draft_id, person, count(*) AS shifts, count(breaching.entry_id) AS breaches
    FROM draft_services JOIN drafted_shifts USING (service_id) LEFT JOIN breaching USING (entry_id)
    GROUP BY ALL
), sizes AS (
    SELECT draft_id, count(*) AS services FROM draft_services GROUP BY ALL
)
SELECT draft_id, team_id, period, coalesce(services, 0) AS n_services,
    coalesce(sum(shifts), 0)::BIGINT AS n_shifts, count(person) AS n_people,
    first(person ORDER BY shifts DESC, person) AS top_person,
    coalesce(sum(breaches), 0)::BIGINT AS n_breaches,
    sunday_time || thursday_time || motto || location IS NOT NULL AS published
FROM roster_drafts LEFT JOIN sizes USING (draft_id) LEFT JOIN loads USING (draft_id)
GROUP BY ALL
