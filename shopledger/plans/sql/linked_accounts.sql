WITH RECURSIVE contacts AS (
    SELECT entity_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM user_versions WHERE contains(email, '@')
    UNION
    SELECT entity_id, regexp_replace(telephone, '[^0-9]', '', 'g')
    FROM user_versions WHERE regexp_matches(telephone, '[1-9]')
),
links AS (SELECT DISTINCT a.entity_id, b.entity_id AS other FROM contacts a JOIN contacts b USING (contact)),
reached(entity_id, origin) AS (
    SELECT entity_id, entity_id FROM user_versions
    UNION
    SELECT other, origin FROM reached JOIN links USING (entity_id) WHERE origin < other
)
SELECT entity_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY entity_id
