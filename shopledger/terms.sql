WITH
-- Histories
all_versions AS (
    SELECT 'users' AS table_name, id, entity_id, valid_from, valid_until FROM user_versions
    UNION ALL SELECT 'orders', id, entity_id, valid_from, valid_until FROM order_versions
    UNION ALL SELECT 'order_items', id, entity_id, valid_from, valid_until FROM item_versions
),
current_users AS (FROM user_versions WHERE valid_until IS NULL QUALIFY id = max(id) OVER (PARTITION BY entity_id)),
current_orders AS (FROM order_versions WHERE valid_until IS NULL QUALIFY id = max(id) OVER (PARTITION BY entity_id)),
current_items AS (FROM item_versions WHERE valid_until IS NULL QUALIFY id = max(id) OVER (PARTITION BY entity_id)),
first_orders AS (FROM order_versions QUALIFY id = min(id) OVER (PARTITION BY entity_id)),
first_items AS (FROM item_versions QUALIFY id = min(id) OVER (PARTITION BY entity_id)),
last_orders AS (FROM order_versions QUALIFY id = max(id) OVER (PARTITION BY entity_id)),
dropped_orders AS (
    SELECT entity_id AS order_id, valid_until AS dropped_at FROM last_orders ANTI JOIN current_orders USING (entity_id)
),

-- Sales
lines AS (
    SELECT i.entity_id AS item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
           i.quantity * i.unit_price::DECIMAL(38, 2) AS amount,
           o.user_id, o.order_date, date_trunc('month', o.order_date)::DATE AS order_month,
           o.status, o.payment_method, o.shipping_city
    FROM current_items i JOIN current_orders o ON o.entity_id = i.order_id
),
members AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
buyer_figures AS (
    SELECT o.user_id, (DATE '2025-12-31' - max(o.order_date))::INT AS recency_days,
           count(DISTINCT o.entity_id) AS order_count, coalesce(sum(amount), 0) AS spend
    FROM current_orders o LEFT JOIN lines ON lines.order_id = o.entity_id
    WHERE o.order_date <= DATE '2025-12-31'
    GROUP BY o.user_id
),

-- Product documents
fetched_elements AS (
    SELECT fetch_id, fetched_at, generate_subscripts(docs, 1)::INT AS place, unnest(docs) AS doc
    FROM (
        SELECT DISTINCT fetch_id, fetched_at, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS docs
        FROM product_fetches WHERE http_status < 400
    )
),
good_documents AS (
    FROM (
        SELECT fetch_id, place, fetched_at,
               if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS id,
               if(json_type(doc, '$.title') = 'VARCHAR', doc ->> '$.title', NULL) AS title,
               if(json_type(doc, '$.price') <> 'VARCHAR', try_cast(doc ->> '$.price' AS DECIMAL(18, 2)), NULL) AS price,
               if(json_type(doc, '$.description') = 'VARCHAR', doc ->> '$.description', NULL) AS description,
               if(json_type(doc, '$.category') = 'VARCHAR', doc ->> '$.category', NULL) AS category,
               if(json_type(doc, '$.image') = 'VARCHAR', doc ->> '$.image', NULL) AS image,
               if(json_type(doc, '$.rating.rate') <> 'VARCHAR', try_cast(doc ->> '$.rating.rate' AS DOUBLE), NULL)
                   AS rating_rate,
               if(json_type(doc, '$.rating.count') LIKE '%BIGINT', try_cast(doc ->> '$.rating.count' AS BIGINT), NULL)
                   AS rating_count
        FROM fetched_elements
    )
    WHERE id IS NOT NULL AND price IS NOT NULL
),

-- Exported rows
export_objects AS (
    SELECT DISTINCT export_id, exported_at, table_name,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
    FROM version_exports
),
export_stamps AS (
    SELECT export_id, field, coalesce(doc ->> field, '') AS written,
           CASE WHEN regexp_full_match(
                    written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN try_cast(written[:19] AS TIMESTAMP) - to_minutes(coalesce(
                    try_cast(written[-6:-4] AS INT) * 60 + try_cast(written[-6] || written[-2:] AS INT), 0))
           END AS stamp
    FROM export_objects, (VALUES ('valid_from'), ('valid_until')) AS fields(field)
),
exported AS (
    SELECT export_id, table_name, doc,
           if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS id,
           if(json_type(doc, '$.entity_id') LIKE '%BIGINT', try_cast(doc ->> '$.entity_id' AS BIGINT), NULL)
               AS entity_id,
           if(doc IS NOT NULL AND f.written = '', date_trunc('second', exported_at), f.stamp) AS valid_from,
           u.stamp AS valid_until,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN id IS NULL OR entity_id IS NULL THEN 'bad_key'
                WHEN (f.stamp IS NULL AND f.written <> '') OR (u.stamp IS NULL AND u.written <> '') THEN 'bad_stamp'
           END AS problem
    FROM export_objects JOIN export_stamps f USING (export_id) JOIN export_stamps u USING (export_id)
    WHERE f.field = 'valid_from' AND u.field = 'valid_until'
),

-- Feeds. They are run twice: on the stored histories (base 'stored') and on nothing (base 'empty').
user_events AS (SELECT DISTINCT * FROM user_feed),
order_events AS (SELECT DISTINCT * FROM order_feed),
item_events AS (
    SELECT DISTINCT e.*, p.price AS unit_price FROM item_feed e LEFT JOIN products p ON p.id = e.product_id
),
all_deliveries AS (
    SELECT 'users' AS table_name, change_id, chg_at, landed_at, op FROM user_feed
    UNION ALL SELECT 'orders', change_id, chg_at, landed_at, op FROM order_feed
    UNION ALL SELECT 'order_items', change_id, chg_at, landed_at, op FROM item_feed
),
user_creates AS (SELECT DISTINCT ON (entity_id) * FROM user_events WHERE op = 'create' ORDER BY chg_at, change_id),
order_creates AS (SELECT DISTINCT ON (entity_id) * FROM order_events WHERE op = 'create' ORDER BY chg_at, change_id),
item_creates AS (SELECT DISTINCT ON (entity_id) * FROM item_events WHERE op = 'create' ORDER BY chg_at, change_id),
user_starts AS (
    SELECT 'stored' AS base, * EXCLUDE (valid_from, valid_until), valid_from AS chg_at FROM current_users
    UNION ALL BY NAME SELECT 'stored' AS base, * FROM user_creates ANTI JOIN user_versions USING (entity_id)
    UNION ALL BY NAME SELECT 'empty' AS base, * FROM user_creates
),
order_starts AS (
    SELECT 'stored' AS base, * EXCLUDE (valid_from, valid_until), valid_from AS chg_at FROM current_orders
    UNION ALL BY NAME SELECT 'stored' AS base, * FROM order_creates ANTI JOIN order_versions USING (entity_id)
    UNION ALL BY NAME SELECT 'empty' AS base, * FROM order_creates
),
item_starts AS (
    SELECT 'stored' AS base, * EXCLUDE (valid_from, valid_until), valid_from AS chg_at FROM current_items
    UNION ALL BY NAME SELECT 'stored' AS base, * FROM item_creates ANTI JOIN item_versions USING (entity_id)
    UNION ALL BY NAME SELECT 'empty' AS base, * FROM item_creates
),
order_ends AS (
    SELECT base, entity_id, min(e.chg_at) AS ended_at
    FROM order_starts s JOIN order_events e USING (entity_id)
    WHERE e.op = 'drop' AND e.chg_at >= s.chg_at
    GROUP BY ALL
),
item_ends AS (
    SELECT s.base, s.entity_id,
           (SELECT min(o.ended_at) FROM order_ends o
            WHERE o.base = s.base AND o.entity_id = s.order_id AND o.ended_at >= s.chg_at) AS cascaded_at,
           (SELECT min(e.chg_at) FROM item_events e
            WHERE e.entity_id = s.entity_id AND e.op = 'drop' AND e.chg_at >= s.chg_at) AS dropped_at
    FROM item_starts s
),
user_steps AS (
    SELECT *, 0 AS phase FROM user_starts
    UNION ALL BY NAME
    SELECT base, e.*, 1 AS phase FROM user_starts s JOIN user_events e ON e.entity_id = s.entity_id
    WHERE e.op = 'change' AND e.chg_at >= s.chg_at
),
order_steps AS (
    SELECT *, 0 AS phase FROM order_starts
    UNION ALL BY NAME
    SELECT base, e.*, 1 AS phase
    FROM order_starts s LEFT JOIN order_ends USING (base, entity_id) JOIN order_events e ON e.entity_id = s.entity_id
    WHERE e.op = 'change' AND e.chg_at BETWEEN s.chg_at AND coalesce(ended_at, 'infinity')
),
item_steps AS (
    SELECT *, 0 AS phase FROM item_starts
    UNION ALL BY NAME
    SELECT base, e.*, 1 AS phase
    FROM item_starts s JOIN item_ends USING (base, entity_id) JOIN item_events e ON e.entity_id = s.entity_id
    WHERE e.op = 'change' AND e.chg_at BETWEEN s.chg_at AND coalesce(dropped_at, 'infinity')
      AND e.chg_at < coalesce(cascaded_at, 'infinity')
),
applied_users AS (
    SELECT base,
           coalesce(id, if(base = 'stored', (SELECT coalesce(max(id), 0) FROM user_versions), 0)
                        + count(change_id) OVER (PARTITION BY base ORDER BY chg_at, phase, change_id)) AS id,
           entity_id, first(first_name) OVER life AS first_name, first(last_name) OVER life AS last_name,
           last_value(email IGNORE NULLS) OVER life AS email, last_value(telephone IGNORE NULLS) OVER life AS telephone,
           first(age) OVER life AS age, first(gender) OVER life AS gender,
           last_value(city IGNORE NULLS) OVER life AS city, first(registration_date) OVER life AS registration_date,
           chg_at AS valid_from, lead(chg_at) OVER life AS valid_until
    FROM user_steps
    WINDOW life AS (PARTITION BY base, entity_id ORDER BY phase, chg_at, change_id)
    UNION ALL BY NAME SELECT 'stored' AS base, * FROM user_versions ANTI JOIN current_users USING (id)
),
applied_orders AS (
    SELECT base,
           coalesce(id, if(base = 'stored', (SELECT coalesce(max(id), 0) FROM order_versions), 0)
                        + count(change_id) OVER (PARTITION BY base ORDER BY chg_at, phase, change_id)) AS id,
           entity_id, first(user_id) OVER life AS user_id, first(order_date) OVER life AS order_date,
           last_value(status IGNORE NULLS) OVER life AS status, first(payment_method) OVER life AS payment_method,
           last_value(shipping_city IGNORE NULLS) OVER life AS shipping_city,
           chg_at AS valid_from, coalesce(lead(chg_at) OVER life, ended_at) AS valid_until
    FROM order_steps LEFT JOIN order_ends USING (base, entity_id)
    WINDOW life AS (PARTITION BY base, entity_id ORDER BY phase, chg_at, change_id)
    UNION ALL BY NAME SELECT 'stored' AS base, * FROM order_versions ANTI JOIN current_orders USING (id)
),
applied_items AS (
    SELECT base,
           coalesce(id, if(base = 'stored', (SELECT coalesce(max(id), 0) FROM item_versions), 0)
                        + count(change_id) OVER (PARTITION BY base ORDER BY chg_at, phase, change_id)) AS id,
           entity_id, first(order_id) OVER life AS order_id,
           last_value(product_id IGNORE NULLS) OVER life AS product_id,
           last_value(quantity IGNORE NULLS) OVER life AS quantity,
           (last_value(if(phase = 0 OR product_id IS NOT NULL, [unit_price], NULL) IGNORE NULLS) OVER life)[1]
               AS unit_price,
           chg_at AS valid_from, coalesce(lead(chg_at) OVER life, least(cascaded_at, dropped_at)) AS valid_until
    FROM item_steps JOIN item_ends USING (base, entity_id)
    WINDOW life AS (PARTITION BY base, entity_id ORDER BY phase, chg_at, change_id)
    UNION ALL BY NAME SELECT 'stored' AS base, * FROM item_versions ANTI JOIN current_items USING (id)
)
