WITH windowed AS (
    SELECT chg_at::DATE - back::INT AS window_start, product_id, sum(quantity)::BIGINT AS units, count(*) AS item_count
    FROM item_events, range(7) AS days(back)
    WHERE op = 'create' AND product_id IS NOT NULL AND quantity > 0 AND landed_at <= chg_at + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, product_id))::INT AS place,
       product_id, units, item_count
FROM windowed
QUALIFY place <= 10
