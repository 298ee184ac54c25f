WITH profiled AS (
    SELECT DISTINCT ON (item_id) order_id, quantity, amount, city, gender, (floor(age / 10) * 10)::INT AS age_band
    FROM lines l
    JOIN first_orders f ON f.entity_id = l.order_id
    LEFT JOIN user_versions u ON u.entity_id = l.user_id
        AND u.valid_from <= f.valid_from AND f.valid_from < coalesce(u.valid_until, 'infinity')
    ORDER BY u.id DESC
)
SELECT city, gender, age_band, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue
FROM profiled
GROUP BY ALL
