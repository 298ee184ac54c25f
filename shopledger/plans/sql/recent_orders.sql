SELECT o.entity_id AS order_id, user_id, order_date, status, (DATE '2025-12-31' - order_date)::INT AS days_ago,
       coalesce(registration_date BETWEEN DATE '2025-12-17' AND DATE '2025-12-31', false) AS new_user
FROM current_orders o LEFT JOIN current_users u ON u.entity_id = o.user_id
WHERE order_date BETWEEN DATE '2025-12-17' AND DATE '2025-12-31'
