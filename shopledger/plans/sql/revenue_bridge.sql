WITH per_product AS (
    SELECT make_date(2025, month(order_date), 1) AS new_month, product_id,
           sum(quantity) FILTER (year(order_date) = 2024) AS q0, sum(amount) FILTER (year(order_date) = 2024) AS r0,
           sum(quantity) FILTER (year(order_date) = 2025) AS q1, sum(amount) FILTER (year(order_date) = 2025) AS r1
    FROM lines
    WHERE year(order_date) IN (2024, 2025) AND quantity > 0 AND product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
),
valued AS (
    SELECT *, (sign(r0) * (((abs(r0) * 200)::HUGEINT * q1 + q0) // (2 * q0)))::DECIMAL(34, 0) * 0.01 AS v
    FROM per_product
)
SELECT new_month AS order_month, category, coalesce(sum(r0), 0) AS old_revenue, coalesce(sum(r1), 0) AS revenue,
       coalesce(sum(v - r0), 0) AS volume_effect, coalesce(sum(r1 - v), 0) AS price_effect,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0) AS gained, coalesce(sum(r0) FILTER (r1 IS NULL), 0) AS lost
FROM valued LEFT JOIN products p ON p.id = product_id
GROUP BY ALL
