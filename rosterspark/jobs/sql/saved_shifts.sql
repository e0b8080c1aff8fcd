-- The filled slots of every valid save.
-- uses: saved_services, saved_values, roles
SELECT s.*, role, text AS person
FROM saved_services s
JOIN saved_values v ON v.save_id = s.save_id AND v.pos = s.service_pos
JOIN roles ON role = v.key
WHERE field = 'dias[].asignados.*' AND text <> ''
