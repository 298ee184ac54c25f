WITH observed AS (
    SELECT DISTINCT ON (id, fetched_at) id AS product_id, fetched_at, price
    FROM good_documents ORDER BY fetch_id DESC, place DESC
),
marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at) AS opens
    FROM observed
),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY fetched_at) AS version_no FROM marked)
SELECT product_id, version_no::INT AS version_no, price, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_until,
       count(*) AS observations
FROM numbered
GROUP BY product_id, version_no, price
