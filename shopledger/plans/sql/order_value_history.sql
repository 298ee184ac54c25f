WITH instants AS (SELECT DISTINCT order_id, unnest([valid_from, valid_until]) AS t FROM item_versions),
states AS (
    SELECT s.order_id, t, count(i.id) AS item_count,
           coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS order_value
    FROM instants s
    LEFT JOIN item_versions i ON i.order_id = s.order_id AND valid_from <= t AND t < coalesce(valid_until, 'infinity')
    WHERE t IS NOT NULL
    GROUP BY ALL
),
changed AS (
    FROM states
    QUALIFY (item_count, order_value) IS DISTINCT FROM
            lag((item_count, order_value)) OVER (PARTITION BY order_id ORDER BY t)
)
SELECT order_id, t AS valid_from, lead(t) OVER (PARTITION BY order_id ORDER BY t) AS valid_until,
       item_count, order_value
FROM changed
QUALIFY item_count > 0
