-- Each person's last dropout notice for each date.
SELECT team_id, person, service_date, notice_id, replacement
FROM dropouts
WHERE person <> '' AND service_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY team_id, person, service_date ORDER BY reported_at DESC, notice_id DESC) = 1
