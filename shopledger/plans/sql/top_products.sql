WITH sold AS (
    SELECT order_month, category, product_id, title,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
    FROM lines JOIN products p ON p.id = product_id
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, title, units, revenue
FROM sold
QUALIFY place <= 5
