WITH children AS (
    SELECT 'orders_to_users' AS relation, id, user_id AS parent,
           user_id IN (SELECT entity_id FROM user_versions) AS known,
           user_id IN (SELECT entity_id FROM current_users) AS live
    FROM order_versions WHERE valid_until IS NULL
    UNION ALL
    SELECT 'items_to_orders', id, order_id,
           order_id IN (SELECT entity_id FROM order_versions), order_id IN (SELECT entity_id FROM current_orders)
    FROM item_versions WHERE valid_until IS NULL
    UNION ALL
    SELECT 'items_to_products', id, product_id, product_id IN (SELECT id FROM products), true
    FROM item_versions WHERE valid_until IS NULL
)
SELECT relation, count(id) AS child_rows, count(id) - count(parent) AS null_keys,
       count(parent) FILTER (NOT known) AS unknown_parent, count(parent) FILTER (known AND NOT live) AS closed_parent
FROM (VALUES ('orders_to_users'), ('items_to_orders'), ('items_to_products')) AS names(relation)
LEFT JOIN children USING (relation)
GROUP BY relation
