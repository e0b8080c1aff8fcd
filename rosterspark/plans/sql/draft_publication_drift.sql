-- uses: current_saves, saved_shifts, dated_shifts, roles
WITH saved AS (
    SELECT team_id, period, service_date, role, person
    FROM saved_shifts SEMI JOIN current_saves USING (save_id) WHERE service_date IS NOT NULL
), drafted AS (
    SELECT team_id, period, service_date, role, person
    FROM dated_shifts SEMI JOIN roles USING (role) SEMI JOIN current_saves USING (team_id, period)
)
SELECT *, 'document_only' AS side FROM (FROM saved EXCEPT FROM drafted)
UNION ALL
SELECT *, 'draft_only' FROM (FROM drafted EXCEPT FROM saved)
