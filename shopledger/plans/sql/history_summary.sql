SELECT table_name, count(id) AS total_rows, count(id) - count(valid_until) AS current_rows,
       count(DISTINCT entity_id) AS entities,
       coalesce(max(id), 0) + 1 AS next_id, coalesce(max(entity_id), 0) + 1 AS next_entity_id
FROM (VALUES ('users'), ('orders'), ('order_items')) AS names(table_name) LEFT JOIN all_versions USING (table_name)
GROUP BY table_name
