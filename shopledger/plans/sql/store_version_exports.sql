WITH versions AS (
    SELECT table_name, id, arg_min(entity_id, export_id) AS entity_id, arg_min(valid_from, export_id) AS valid_from,
           arg_min(valid_until, export_id) FILTER (valid_until IS NOT NULL) AS valid_until
    FROM exported
    WHERE problem IS NULL AND table_name IN ('users', 'orders', 'order_items')
    GROUP BY table_name, id
)
SELECT table_name, id, coalesce(s.entity_id, v.entity_id) AS entity_id,
       coalesce(s.valid_from, v.valid_from) AS valid_from, coalesce(s.valid_until, v.valid_until) AS valid_until,
       CASE WHEN s.entity_id IS NULL THEN 'appended'
            WHEN s.valid_until IS NULL AND v.valid_until IS NOT NULL THEN 'closed'
            ELSE 'kept'
       END AS outcome
FROM all_versions s FULL JOIN versions v USING (table_name, id)
