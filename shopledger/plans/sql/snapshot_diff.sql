WITH states AS (
    SELECT side, entity_id, id, status, shipping_city
    FROM order_versions, (VALUES ('old', TIMESTAMP '2025-07-01'), ('new', TIMESTAMP '2025-10-01')) AS instants(side, t)
    WHERE valid_from <= t AND t < coalesce(valid_until, 'infinity')
    QUALIFY id = max(id) OVER (PARTITION BY side, entity_id)
)
SELECT entity_id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       o.id AS old_id, o.status AS old_status, o.shipping_city AS old_shipping_city,
       n.id AS new_id, n.status AS new_status, n.shipping_city AS new_shipping_city
FROM (FROM states WHERE side = 'old') o FULL JOIN (FROM states WHERE side = 'new') n USING (entity_id)
WHERE difference <> 'changed' OR o.status IS DISTINCT FROM n.status OR o.shipping_city IS DISTINCT FROM n.shipping_city
