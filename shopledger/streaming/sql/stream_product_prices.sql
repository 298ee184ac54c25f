SELECT id AS product_id, last(price ORDER BY fetched_at, fetch_id, place) AS price,
       min(price) AS min_price, max(price) AS max_price, count(*) AS documents,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM good_documents
GROUP BY id
