SELECT p.id AS product_id, category, rating.rate AS rating_rate,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyers,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, p.id) AS category_rank
FROM products p LEFT JOIN lines ON lines.product_id = p.id
GROUP BY p.id, category, rating.rate
