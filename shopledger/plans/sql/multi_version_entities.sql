SELECT table_name, entity_id, count(*) AS versions, count(*) - count(valid_until) AS open_versions,
       min(id) AS first_id, max(id) AS last_id
FROM all_versions
GROUP BY table_name, entity_id
HAVING count(*) > 1
