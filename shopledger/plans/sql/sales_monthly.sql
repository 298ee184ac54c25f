WITH monthly AS (
    SELECT order_month, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
    FROM lines GROUP BY order_month
)
SELECT m.*, m.revenue::DOUBLE / m.order_count AS mean_order_value,
       m.revenue::DOUBLE / nullif(p.revenue, 0)::DOUBLE - 1 AS growth
FROM monthly m LEFT JOIN monthly p ON p.order_month + INTERVAL 1 MONTH = m.order_month
