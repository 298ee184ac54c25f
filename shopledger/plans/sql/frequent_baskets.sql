WITH RECURSIVE found(order_id, ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id)
    FROM found JOIN members USING (order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 5
)
SELECT array_to_string(ids, ',') AS product_set, len(ids)::INT AS set_size, count(*) AS baskets
FROM found
WHERE len(ids) > 1
GROUP BY ids
