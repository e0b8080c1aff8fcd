-- The distinct standby names of each service that have no entry in it.
-- uses: standby_names
SELECT DISTINCT service_id, team_id, person
FROM standby_names ANTI JOIN shift_entries USING (service_id, person)
WHERE person <> ''
