SELECT id, entity_id, email, city, valid_from, valid_until
FROM user_versions
WHERE entity_id = (SELECT entity_id FROM user_versions GROUP BY entity_id HAVING count(*) > 1 ORDER BY min(id) LIMIT 1)
