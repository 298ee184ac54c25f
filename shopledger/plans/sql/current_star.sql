SELECT item_id, order_id, user_id, product_id, order_date, status, payment_method, shipping_city,
       city AS user_city, gender, age, title, category, quantity, unit_price, amount
FROM lines LEFT JOIN current_users u ON u.entity_id = user_id LEFT JOIN products p ON p.id = product_id
