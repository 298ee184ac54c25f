WITH applied AS (
    SELECT 'users' AS table_name, id, valid_from, valid_until FROM applied_users WHERE base = 'stored'
    UNION ALL SELECT 'orders', id, valid_from, valid_until FROM applied_orders WHERE base = 'stored'
    UNION ALL SELECT 'order_items', id, valid_from, valid_until FROM applied_items WHERE base = 'stored'
),
lives AS (
    SELECT table_name, if(s.id IS NULL, a.valid_from, '-infinity') AS written_at,
           if(s.valid_until IS NULL, coalesce(a.valid_until, 'infinity'), '-infinity') AS closed_at, count(*) AS n
    FROM applied a LEFT JOIN all_versions s USING (table_name, id)
    GROUP BY ALL
),
batches AS (
    SELECT DISTINCT chg_at AS batch_at, unnest(['users', 'orders', 'order_items']) AS table_name FROM all_deliveries
)
SELECT batch_at, b.table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (closed_at > batch_at), 0)::BIGINT AS current_rows
FROM batches b LEFT JOIN lives l ON l.table_name = b.table_name AND written_at <= batch_at
GROUP BY ALL
