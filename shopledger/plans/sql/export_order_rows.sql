SELECT * REPLACE (
    strftime(order_date, '%Y-%m-%d') AS order_date,
    strftime(valid_from, '%Y-%m-%dT%H:%M:%S+00:00') AS valid_from,
    strftime(valid_until, '%Y-%m-%dT%H:%M:%S+00:00') AS valid_until
)
FROM order_versions
