SELECT o.change_id, o.entity_id AS order_id, o.user_id, o.chg_at AS placed_at, count(i.change_id) AS item_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS order_value
FROM order_events o
LEFT JOIN item_events i ON i.order_id = o.entity_id AND i.chg_at BETWEEN o.chg_at AND o.chg_at + INTERVAL 24 HOUR
    AND i.op = 'create' AND i.landed_at <= i.chg_at + INTERVAL 7 DAY
WHERE o.op = 'create' AND o.landed_at <= o.chg_at + INTERVAL 7 DAY
GROUP BY ALL
