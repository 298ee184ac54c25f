WITH drops AS (SELECT entity_id AS order_id, min(chg_at) AS closed_at FROM order_feed WHERE op = 'drop' GROUP BY ALL)
SELECT entity_id, order_id, closed_at
FROM item_starts JOIN item_ends USING (base, entity_id) JOIN drops USING (order_id)
WHERE base = 'stored' AND closed_at BETWEEN chg_at AND coalesce(dropped_at, 'infinity')
