WITH cells AS (
    SELECT 'users' AS table_name, id, entity_id,
           unnest(['first_name', 'last_name', 'age', 'gender', 'registration_date']) AS column_name,
           unnest([first_name, last_name, age::VARCHAR, gender, registration_date::VARCHAR]) AS cell
    FROM user_versions
    UNION ALL
    SELECT 'orders', id, entity_id, unnest(['user_id', 'order_date', 'payment_method']),
           unnest([user_id::VARCHAR, order_date::VARCHAR, payment_method])
    FROM order_versions
    UNION ALL
    SELECT 'order_items', id, entity_id, 'order_id', order_id::VARCHAR FROM item_versions
),
differing AS (
    FROM cells
    QUALIFY cell IS DISTINCT FROM first_value(cell) OVER (PARTITION BY table_name, entity_id, column_name ORDER BY id)
)
SELECT table_name, entity_id, column_name, count(*) AS differing_rows, min(id) AS first_bad_id
FROM differing
GROUP BY ALL
