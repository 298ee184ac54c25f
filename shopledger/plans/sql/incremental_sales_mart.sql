WITH instants AS (FROM (VALUES (false, TIMESTAMP '2025-12-01'), (true, TIMESTAMP '2026-01-01')) AS pair(is_new, t)),
orders_then AS (
    FROM order_versions JOIN instants ON valid_from <= t AND t < coalesce(valid_until, 'infinity')
    QUALIFY id = max(id) OVER (PARTITION BY t, entity_id)
),
items_then AS (
    FROM item_versions JOIN instants ON valid_from <= t AND t < coalesce(valid_until, 'infinity')
    QUALIFY id = max(id) OVER (PARTITION BY t, entity_id)
),
sold AS (
    SELECT o.is_new, order_date, shipping_city, coalesce(quantity, 0) AS pieces,
           coalesce(quantity * unit_price::DECIMAL(38, 2), 0) AS amount
    FROM items_then i JOIN orders_then o ON o.entity_id = i.order_id AND o.t = i.t
)
SELECT order_date, shipping_city,
       (sum(pieces) FILTER (NOT is_new))::BIGINT AS old_units, sum(amount) FILTER (NOT is_new) AS old_revenue,
       (sum(pieces) FILTER (is_new))::BIGINT AS units, sum(amount) FILTER (is_new) AS revenue,
       CASE WHEN old_units IS NULL THEN 'inserted' WHEN units IS NULL THEN 'deleted'
            WHEN units = old_units AND revenue = old_revenue THEN 'kept' ELSE 'updated'
       END AS outcome
FROM sold
GROUP BY order_date, shipping_city
