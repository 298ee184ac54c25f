WITH sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM sized a JOIN sized b ON b.order_id = a.order_id AND b.product_id > a.product_id
    GROUP BY ALL
)
SELECT *, together / baskets_a AS confidence_ab, together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT order_id) FROM members) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE together >= 3
