WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY id) AS n FROM order_versions)
SELECT entity_id, n AS seq, if(n = 1, 'create', 'change') AS op, valid_from AS chg_at, id AS version_id,
       if(n = 1, user_id, NULL) AS user_id, if(n = 1, order_date, NULL) AS order_date, status,
       if(n = 1, payment_method, NULL) AS payment_method, shipping_city
FROM numbered
UNION ALL
SELECT entity_id, n + 1, 'drop', valid_until, id, NULL, NULL, NULL, NULL, NULL
FROM numbered SEMI JOIN last_orders USING (id)
WHERE valid_until IS NOT NULL
