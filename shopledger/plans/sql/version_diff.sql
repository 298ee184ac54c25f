SELECT v.id, v.entity_id, v.valid_from, p.status AS old_status, v.status,
       p.shipping_city AS old_shipping_city, v.shipping_city,
       v.status IS DISTINCT FROM p.status AS status_changed,
       v.shipping_city IS DISTINCT FROM p.shipping_city AS city_changed,
       NOT (status_changed OR city_changed) AS is_noop
FROM order_versions v ASOF JOIN order_versions p ON p.entity_id = v.entity_id AND v.id > p.id
