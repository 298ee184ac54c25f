WITH placed AS (
    SELECT *, id = min(id) OVER entity AS is_first, id = max(id) OVER entity AS is_last
    FROM all_versions WINDOW entity AS (PARTITION BY table_name, entity_id)
),
happened AS (
    SELECT table_name, valid_from AS batch_at, if(is_first, 'create', 'change') AS op FROM placed
    UNION ALL SELECT table_name, valid_until, 'drop' FROM placed WHERE is_last AND valid_until IS NOT NULL
),
counted AS (
    SELECT table_name, batch_at, count(*) FILTER (op = 'create') AS created,
           count(*) FILTER (op = 'change') AS changed, count(*) FILTER (op = 'drop') AS dropped
    FROM happened GROUP BY ALL
)
SELECT *, (sum(created - dropped) OVER (PARTITION BY table_name ORDER BY batch_at))::BIGINT AS live_entities
FROM counted
