SELECT l.*, l.valid_until IS NOT NULL AS is_dropped, f.valid_from AS created_at
FROM last_orders l JOIN first_orders f ON f.entity_id = l.entity_id
