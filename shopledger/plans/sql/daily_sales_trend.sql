WITH sold AS (
    SELECT category, order_date, sum(amount) AS amount FROM lines JOIN products p ON p.id = product_id GROUP BY ALL
),
calendar AS (
    SELECT category, t::DATE AS sales_date
    FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL),
         generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS days(t)
)
SELECT category, sales_date,
       coalesce(sum(amount) FILTER (order_date = sales_date), 0) AS revenue,
       coalesce(sum(amount) FILTER (order_date BETWEEN sales_date - 6 AND sales_date), 0) AS revenue_7d,
       coalesce(sum(amount) FILTER (order_date BETWEEN date_trunc('year', sales_date) AND sales_date), 0)
           AS revenue_ytd,
       coalesce(sum(amount) FILTER (order_date = sales_date - 364), 0) AS revenue_year_ago
FROM calendar LEFT JOIN sold USING (category)
GROUP BY category, sales_date
