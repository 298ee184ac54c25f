WITH
cities AS (SELECT unnest(['Tallinn', 'Tartu', 'Narva', 'Pärnu', 'Viljandi', 'Võru', 'Kuressaare', 'Jõhvi']) AS name),
shipping_cities AS (SELECT unnest(['Tallinn', 'Tartu', 'Narva', 'Pärnu', 'Jõhvi']) AS name),
statuses AS (SELECT unnest(['pending', 'paid', 'shipped', 'delivered', 'cancelled']) AS name)
SELECT 'users' AS table_name, (SELECT max(id) FROM user_versions) + row_number() OVER (ORDER BY entity_id) AS id,
       entity_id, u.id AS replaced_id, c.name AS city, NULL::VARCHAR AS status, NULL::VARCHAR AS shipping_city
FROM current_users u JOIN cities c ON lower(c.name) = nfc_normalize(lower(trim(u.city, ' ')))
WHERE c.name <> u.city
UNION ALL
SELECT 'orders', (SELECT max(id) FROM order_versions) + row_number() OVER (ORDER BY entity_id),
       entity_id, o.id, NULL, coalesce(s.name, o.status), coalesce(c.name, o.shipping_city)
FROM current_orders o
LEFT JOIN statuses s ON s.name = lower(trim(o.status, ' '))
LEFT JOIN shipping_cities c ON lower(c.name) = nfc_normalize(lower(trim(o.shipping_city, ' ')))
WHERE (s.name <> o.status OR c.name <> o.shipping_city)
