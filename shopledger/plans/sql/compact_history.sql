WITH marked AS (
    SELECT *, (valid_from, user_id, order_date, status, payment_method, shipping_city) IS DISTINCT FROM
              lag((valid_until, user_id, order_date, status, payment_method, shipping_city))
                  OVER (PARTITION BY entity_id ORDER BY id) AS opens
    FROM order_versions
    WHERE coalesce(valid_until, 'infinity') > valid_from
),
runs AS (SELECT *, count_if(opens) OVER (PARTITION BY entity_id ORDER BY id) AS run FROM marked)
SELECT min(id) AS id, entity_id, user_id, order_date, status, payment_method, shipping_city,
       first(valid_from ORDER BY id) AS valid_from, last(valid_until ORDER BY id) AS valid_until,
       count(*) AS merged_rows
FROM runs
GROUP BY entity_id, run, user_id, order_date, status, payment_method, shipping_city
