SELECT DISTINCT ON (o.id) o.id, o.entity_id, o.user_id, o.valid_from, u.id AS user_version_id, u.email, u.city
FROM order_versions o
LEFT JOIN user_versions u
    ON u.entity_id = o.user_id AND u.valid_from <= o.valid_from AND o.valid_from < coalesce(u.valid_until, 'infinity')
ORDER BY u.id DESC
