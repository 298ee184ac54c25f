WITH earning AS (
    SELECT product_id, sum(amount) AS revenue FROM lines WHERE product_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM earning WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
