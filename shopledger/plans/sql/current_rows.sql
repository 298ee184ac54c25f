FROM order_versions WHERE valid_until IS NULL
