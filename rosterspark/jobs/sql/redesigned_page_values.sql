-- The pages of a site after a change of design, apart from their markup.
-- uses: valid_saves
WITH months AS (
    SELECT * FROM valid_saves WHERE message <> ''
    QUALIFY row_number() OVER (
        PARTITION BY team_id, period ORDER BY saved_at DESC, save_id DESC) = 1
), pages AS (
    SELECT *, 'month' AS kind FROM months
    UNION ALL
    SELECT *, 'home' FROM months
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY saved_at DESC, save_id DESC) = 1
)
SELECT team_id, period, pages.kind, title AS old_title, title || ', ' || text AS new_title,
    sha256(body) AS document_sha256
FROM pages JOIN saved_values USING (save_id)
WHERE field = 'meta.ubicacion'
