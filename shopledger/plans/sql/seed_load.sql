WITH keys AS (
    SELECT table_name, entity_id AS source_entity_id,
           row_number() OVER (PARTITION BY table_name ORDER BY entity_id) AS id, parent_table, parent
    FROM (
        SELECT 'users' AS table_name, entity_id, NULL AS parent_table, NULL AS parent FROM current_users
        UNION ALL SELECT 'orders', entity_id, 'users', user_id FROM current_orders
        UNION ALL SELECT 'order_items', entity_id, 'orders', order_id FROM current_items
    )
)
SELECT k.table_name, k.id, k.id AS entity_id, k.source_entity_id, p.id AS parent_id,
       TIMESTAMP '2026-01-01' AS valid_from, NULL::TIMESTAMP AS valid_until
FROM keys k LEFT JOIN keys p ON p.table_name = k.parent_table AND p.source_entity_id = k.parent
