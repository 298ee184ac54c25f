WITH spent AS (SELECT order_id, sum(amount) AS amount FROM lines GROUP BY order_id)
SELECT u.entity_id AS user_id, count(o.id) AS order_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       coalesce(sum(amount), 0) AS spend, order_count >= 2 AS is_repeat,
       if(count(order_date) >= 2, (last_order_date - first_order_date) / (count(order_date) - 1), NULL) AS mean_gap_days
FROM current_users u LEFT JOIN current_orders o ON o.user_id = u.entity_id LEFT JOIN spent ON order_id = o.entity_id
GROUP BY u.entity_id
