WITH starts AS (FROM order_starts WHERE base = 'stored'),
drops AS (
    SELECT entity_id, ended_at, min(change_id) AS change_id
    FROM order_ends JOIN order_events USING (entity_id)
    WHERE base = 'stored' AND op = 'drop' AND chg_at = ended_at
    GROUP BY ALL
)
SELECT e.change_id, entity_id, count(*) AS deliveries,
       CASE WHEN e.op NOT IN ('create', 'change', 'drop') THEN 'bad_op'
            WHEN e.change_id IN (s.change_id, d.change_id) THEN 'applied'
            WHEN e.op = 'create' THEN 'duplicate_create'
            WHEN stored.id IS NULL AND (s.chg_at IS NULL OR e.chg_at < s.chg_at) THEN 'unknown_entity'
            WHEN s.chg_at IS NULL OR e.chg_at > ended_at OR (e.chg_at = ended_at AND e.op = 'drop') THEN 'closed_entity'
            WHEN e.chg_at < s.chg_at THEN 'late'
            ELSE 'applied'
       END AS verdict
FROM order_feed e
LEFT JOIN first_orders stored USING (entity_id) LEFT JOIN starts s USING (entity_id) LEFT JOIN drops d USING (entity_id)
GROUP BY ALL
