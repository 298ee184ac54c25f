FROM (
    SELECT i.id AS item_version_id, o.id AS order_version_id, order_id, product_id, quantity, status,
           greatest(i.valid_from, o.valid_from) AS valid_from, least(i.valid_until, o.valid_until) AS valid_until
    FROM item_versions i JOIN order_versions o ON o.entity_id = i.order_id
)
WHERE valid_from < coalesce(valid_until, 'infinity')
