SELECT bit_count(grouping(category, shipping_city, status))::INT AS subtotal_level, category, shipping_city, status,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM lines LEFT JOIN products p ON p.id = product_id
GROUP BY ROLLUP (category, shipping_city, status)
HAVING count(*) > 0
