-- uses: latest_notices, standby_names
WITH shifts AS (
    SELECT notice_id, team_id, service_id, role, replacement AS person
    FROM latest_notices JOIN shift_entries USING (team_id, person, service_date)
), opened AS (
    SELECT team_id, person, service_date, min(reported_at)::DATE AS reported_on
    FROM dropouts GROUP BY ALL
)
SELECT team_id, person, service_date, notice_id, replacement, CASE
    WHEN notice_id NOT IN (SELECT notice_id FROM shifts) THEN 'no_shift'
    WHEN coalesce(replacement, '') IN ('', person) THEN 'no_replacement'
    WHEN EXISTS (FROM shift_entries e WHERE e.team_id = n.team_id AND e.person = n.replacement
                 AND e.service_date = n.service_date) THEN 'already_assigned'
    WHEN notice_id IN (SELECT notice_id FROM shifts
                       SEMI JOIN restrictions USING (team_id, person, role)) THEN 'ineligible'
    WHEN notice_id IN (SELECT notice_id FROM shifts
                       ANTI JOIN standby_names USING (service_id, person)) THEN 'not_on_standby'
    ELSE 'ok' END AS verdict,
    (service_date - reported_on)::INT AS notice_days
FROM latest_notices n JOIN opened USING (team_id, person, service_date)
