SELECT 'users' AS table_name, id, entity_id, lag(id) OVER chain AS previous_id, valid_from
FROM (SELECT *, (first_name, last_name, email, telephone, age, gender, city, registration_date) AS content
      FROM user_versions)
WINDOW chain AS (PARTITION BY entity_id ORDER BY id)
QUALIFY content IS NOT DISTINCT FROM lag(content) OVER chain
UNION ALL
SELECT 'orders', id, entity_id, lag(id) OVER order_chain, valid_from
FROM (SELECT *, (user_id, order_date, status, payment_method, shipping_city) AS content FROM order_versions)
WINDOW order_chain AS (PARTITION BY entity_id ORDER BY id)
QUALIFY content IS NOT DISTINCT FROM lag(content) OVER order_chain
UNION ALL
SELECT 'order_items', id, entity_id, lag(id) OVER item_chain, valid_from
FROM (SELECT *, (order_id, product_id, quantity, unit_price) AS content FROM item_versions)
WINDOW item_chain AS (PARTITION BY entity_id ORDER BY id)
QUALIFY content IS NOT DISTINCT FROM lag(content) OVER item_chain
