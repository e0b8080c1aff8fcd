WITH RECURSIVE contacts AS (
    SELECT member_id, lower(trim(email, ' ')) AS contact FROM team_members WHERE email LIKE '%@%'
    UNION ALL
    SELECT member_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM team_members WHERE length(digits) >= 8
), reach AS (
    SELECT member_id, member_id AS other FROM team_members
    UNION
    SELECT reach.member_id, b.member_id
    FROM reach JOIN contacts a ON a.member_id = other JOIN contacts b USING (contact)
)
SELECT m.member_id, m.team_id, m.person, min(other) AS identity_id, count(*) AS n_signups,
    count(DISTINCT o.team_id) AS n_teams
FROM team_members m JOIN reach USING (member_id) JOIN team_members o ON o.member_id = other
GROUP BY ALL
