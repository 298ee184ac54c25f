WITH told AS (
    SELECT *, row_number() OVER (ORDER BY chg_at, list_position(['create', 'change', 'drop'], op), change_id) AS turn
    FROM order_events
    WHERE op = 'drop' OR (op IN ('create', 'change') AND status IS NOT NULL)
),
beliefs AS (
    SELECT e.change_id, k.landed_at AS known_from, e.entity_id, e.status, e.chg_at AS valid_from,
           min(n.chg_at) AS valid_until
    FROM told e
    JOIN told k ON k.entity_id = e.entity_id AND k.landed_at >= e.landed_at
    LEFT JOIN told n ON n.entity_id = e.entity_id AND n.turn > e.turn AND n.landed_at <= k.landed_at
    WHERE e.op <> 'drop'
    GROUP BY ALL
),
revised AS (
    FROM beliefs QUALIFY known_from = min(known_from) OVER (PARTITION BY change_id, valid_until)
)
SELECT change_id, known_from, lead(known_from) OVER (PARTITION BY change_id ORDER BY known_from) AS known_until,
       entity_id, status, valid_from, valid_until
FROM revised
