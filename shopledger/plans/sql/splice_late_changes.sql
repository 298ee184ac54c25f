WITH cuts AS (
    SELECT max(v.id) AS source_id, e.change_id, e.status, e.shipping_city, e.chg_at AS valid_from
    FROM order_events e
    JOIN order_versions v ON v.entity_id = e.entity_id AND v.valid_from <= e.chg_at AND e.chg_at < v.valid_until
    WHERE e.op = 'change'
    GROUP BY ALL
),
pieces AS (
    FROM cuts
    UNION ALL
    SELECT id, NULL, status, shipping_city, valid_from FROM order_versions WHERE id IN (SELECT source_id FROM cuts)
)
SELECT source_id, (row_number() OVER run - 1)::INT AS piece_no, v.entity_id, change_id,
       last_value(p.status IGNORE NULLS) OVER run AS status,
       last_value(p.shipping_city IGNORE NULLS) OVER run AS shipping_city,
       p.valid_from, coalesce(lead(p.valid_from) OVER run, v.valid_until) AS valid_until
FROM pieces p JOIN order_versions v ON v.id = source_id
WINDOW run AS (PARTITION BY source_id ORDER BY p.valid_from, change_id NULLS FIRST)
