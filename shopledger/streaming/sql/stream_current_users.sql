SELECT entity_id, last(email ORDER BY id) AS email, last(telephone ORDER BY id) AS telephone,
       last(city ORDER BY id) AS city, count(*) - 1 AS changes, max(valid_from) AS updated_at
FROM applied_users
WHERE base = 'stored' AND (id IN (SELECT id FROM current_users) OR id NOT IN (SELECT id FROM user_versions))
GROUP BY entity_id
