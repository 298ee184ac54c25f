SELECT entity_id AS order_id, user_id, payment_method, chg_at AS created_at, chg_at + INTERVAL 48 HOUR AS deadline
FROM order_creates c
WHERE status = 'pending' AND deadline < (SELECT max(chg_at) FROM order_feed)
  AND NOT EXISTS (
      FROM order_events e
      WHERE e.entity_id = c.entity_id AND e.chg_at BETWEEN c.chg_at AND c.chg_at + INTERVAL 48 HOUR
        AND (e.op = 'drop' OR (e.op = 'change' AND e.status <> 'pending'))
  )
