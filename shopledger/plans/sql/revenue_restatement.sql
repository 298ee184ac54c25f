WITH month_ends AS (FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS ends(t)),
orders_then AS (
    FROM order_versions JOIN month_ends ON valid_from <= t AND t < coalesce(valid_until, 'infinity')
    QUALIFY id = max(id) OVER (PARTITION BY t, entity_id)
),
items_then AS (
    FROM item_versions JOIN month_ends ON valid_from <= t AND t < coalesce(valid_until, 'infinity')
    QUALIFY id = max(id) OVER (PARTITION BY t, entity_id)
),
figures AS (
    SELECT o.t, date_trunc('month', order_date) + INTERVAL 1 MONTH AS own_end,
           sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM items_then i JOIN orders_then o ON o.entity_id = i.order_id AND o.t = i.t
    GROUP BY ALL
)
SELECT (m.t - INTERVAL 1 MONTH)::DATE AS order_month, coalesce(sum(revenue) FILTER (f.t = m.t), 0) AS reported,
       coalesce(sum(revenue) FILTER (f.t = TIMESTAMP '2026-01-01'), 0) AS restated, restated - reported AS difference
FROM month_ends m LEFT JOIN figures f ON f.own_end = m.t
GROUP BY m.t
