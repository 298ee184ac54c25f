SELECT DISTINCT change_id, entity_id, op, product_id, quantity, price AS unit_price,
       quantity * price::DECIMAL(38, 2) AS amount,
       CASE WHEN p.id IS NULL THEN 'unknown_product' WHEN price IS NULL THEN 'no_price' ELSE 'priced' END AS finding
FROM item_feed LEFT JOIN products p ON p.id = product_id
WHERE op IN ('create', 'change') AND product_id IS NOT NULL
