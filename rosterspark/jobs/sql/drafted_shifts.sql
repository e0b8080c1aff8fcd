-- The latest entry of each slot of the planning sheet, unless it leaves the slot vacant.
-- uses: roles
SELECT * FROM shift_entries JOIN roles USING (role)
QUALIFY row_number() OVER (
    PARTITION BY service_id, role ORDER BY entered_at DESC, entry_id DESC) = 1 AND person <> ''
