WITH stays AS (
    FROM order_versions WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY entity_id ORDER BY id)
),
moved AS (
    SELECT a.status AS from_status, b.status AS to_status, epoch(b.valid_from - a.valid_from) / 3600 AS duration
    FROM stays b ASOF JOIN stays a ON a.entity_id = b.entity_id AND b.id > a.id
)
SELECT from_status, to_status, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(duration) AS mean_hours, max(duration) AS max_hours
FROM moved
GROUP BY from_status, to_status
