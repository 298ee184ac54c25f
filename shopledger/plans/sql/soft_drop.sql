WITH cancelled AS (
    SELECT entity_id AS order_id FROM current_orders WHERE status = 'cancelled' AND valid_from <= TIMESTAMP '2026-01-01'
),
open_rows AS (
    SELECT 'orders' AS table_name, id, entity_id, entity_id AS order_id, valid_from
    FROM order_versions WHERE valid_until IS NULL
    UNION ALL
    SELECT 'order_items', id, entity_id, order_id, valid_from FROM item_versions WHERE valid_until IS NULL
)
SELECT *, TIMESTAMP '2026-01-01' AS valid_until
FROM open_rows SEMI JOIN cancelled USING (order_id)
WHERE valid_from <= TIMESTAMP '2026-01-01'
