WITH fetched AS (
    SELECT DISTINCT ON (id) * EXCLUDE (fetch_id, place, fetched_at)
    FROM good_documents ORDER BY fetched_at DESC, fetch_id DESC, place DESC
),
stored AS (SELECT * EXCLUDE (rating), rating.rate AS rating_rate, rating.count AS rating_count FROM products)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN fetched USING (id)
UNION ALL SELECT *, 'inserted' FROM fetched ANTI JOIN stored USING (id)
UNION ALL SELECT *, 'unchanged' FROM (FROM fetched INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM fetched EXCEPT FROM stored) SEMI JOIN stored USING (id)
