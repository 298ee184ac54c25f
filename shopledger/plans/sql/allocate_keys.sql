WITH creates AS (SELECT DISTINCT table_name, change_id, chg_at FROM all_deliveries WHERE op = 'create'),
highest AS (SELECT table_name, max(id) AS last_id, max(entity_id) AS last_entity_id FROM all_versions GROUP BY ALL)
SELECT table_name, change_id, coalesce(last_id, 0) + row_number() OVER turn AS id,
       coalesce(last_entity_id, 0) + row_number() OVER turn AS entity_id
FROM creates LEFT JOIN highest USING (table_name)
WINDOW turn AS (PARTITION BY table_name ORDER BY chg_at, change_id)
