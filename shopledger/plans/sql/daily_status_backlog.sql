WITH standing AS (
    SELECT t, arg_max_null(status, id) AS status
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) AS days(t)
    JOIN order_versions ON valid_from <= t AND t < coalesce(valid_until, 'infinity')
    GROUP BY t, entity_id
)
SELECT t::DATE AS snapshot_date, status, count(*) AS order_count FROM standing GROUP BY ALL
