SELECT (SELECT max(id) FROM item_versions) + row_number() OVER (ORDER BY i.entity_id) AS id,
       i.entity_id, i.order_id, i.product_id, i.quantity, p.price AS unit_price,
       greatest(TIMESTAMP '2026-01-01', (SELECT max(valid_from) FROM item_versions WHERE valid_until IS NULL)) AS valid_from,
       NULL::TIMESTAMP AS valid_until, i.id AS replaced_id
FROM current_items i JOIN current_orders o ON o.entity_id = i.order_id JOIN products p ON p.id = i.product_id
WHERE o.status = 'pending' AND p.price > 0 AND i.unit_price IS DISTINCT FROM p.price
