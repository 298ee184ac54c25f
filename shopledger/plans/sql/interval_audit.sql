WITH chained AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY table_name, entity_id ORDER BY id) AS next_start FROM all_versions
)
SELECT table_name, id, 'negative_length' AS rule_name, entity_id FROM chained WHERE valid_until < valid_from
UNION ALL
SELECT table_name, id, 'left_open', entity_id FROM chained WHERE valid_until IS NULL AND next_start IS NOT NULL
UNION ALL
SELECT table_name, id, 'overlap', entity_id FROM chained WHERE valid_until > next_start
UNION ALL
SELECT table_name, id, 'gap', entity_id FROM chained WHERE valid_until < next_start
UNION ALL
SELECT 'order_items', id, 'open_under_dropped_order', entity_id
FROM item_versions JOIN dropped_orders USING (order_id) WHERE valid_until IS NULL
