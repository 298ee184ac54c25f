SELECT id, entity_id, order_id, valid_from, dropped_at, greatest(dropped_at, valid_from) AS valid_until
FROM item_versions i JOIN dropped_orders USING (order_id)
WHERE i.valid_until IS NULL
