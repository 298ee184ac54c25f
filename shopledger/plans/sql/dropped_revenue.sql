WITH last_items AS (FROM item_versions QUALIFY id = max(id) OVER (PARTITION BY entity_id))
SELECT date_trunc('month', i.valid_until)::DATE AS drop_month,
       if(o.valid_until = i.valid_until, 'order_drop', 'item_drop') AS cause,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS revenue
FROM last_items i LEFT JOIN last_orders o ON o.entity_id = i.order_id
WHERE i.valid_until IS NOT NULL
GROUP BY ALL
