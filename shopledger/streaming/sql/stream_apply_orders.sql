WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY arrival) AS turn
    FROM (
        SELECT *, row_number() OVER (
                      ORDER BY landed_at, chg_at, list_position(['create', 'change', 'drop'], op), change_id) AS arrival
        FROM order_events WHERE op IN ('create', 'change', 'drop')
    )
),
replay AS (
    SELECT entity_id, 0::BIGINT AS turn, NULL::BIGINT AS arrival, c.id, c.id IS NOT NULL AS applied,
           f.id IS NOT NULL AS known, c.id IS NOT NULL AS live,
           c.user_id, c.order_date, c.status, c.payment_method, c.shipping_city, c.valid_from
    FROM (SELECT DISTINCT entity_id FROM queue)
    LEFT JOIN first_orders f USING (entity_id) LEFT JOIN current_orders c USING (entity_id)
    UNION ALL
    SELECT r.entity_id, e.turn, e.arrival, NULL, takes, r.known OR takes, if(takes, op <> 'drop', r.live),
           if(r.known, r.user_id, e.user_id), if(r.known, r.order_date, e.order_date),
           if(takes, coalesce(e.status, r.status), r.status), if(r.known, r.payment_method, e.payment_method),
           if(takes, coalesce(e.shipping_city, r.shipping_city), r.shipping_city), if(takes, chg_at, r.valid_from)
    FROM replay r
    JOIN queue e ON e.entity_id = r.entity_id AND e.turn = r.turn + 1
    JOIN (VALUES (true), (false)) AS outcomes(takes)
        ON takes = if(op = 'create', NOT r.known, r.live AND chg_at >= r.valid_from)
),
chained AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY entity_id ORDER BY turn) AS valid_until FROM replay WHERE applied
)
SELECT coalesce(id, (SELECT coalesce(max(id), 0) FROM order_versions) + count(arrival) OVER (ORDER BY arrival)) AS id,
       entity_id, user_id, order_date, status, payment_method, shipping_city, valid_from, valid_until
FROM chained WHERE live
UNION ALL
FROM order_versions ANTI JOIN chained USING (id)
