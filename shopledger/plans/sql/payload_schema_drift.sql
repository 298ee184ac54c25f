WITH fields AS (SELECT *, unnest(coalesce(list_distinct(json_keys(doc)), [''])) AS json_key FROM export_objects),
typed AS (SELECT *, lower(json_type(doc, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))) AS kind FROM fields)
SELECT table_name, json_key,
       CASE WHEN doc IS NULL THEN 'invalid'
            WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind
       END AS json_type,
       count(*) AS exports, min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM typed
GROUP BY ALL
