SELECT entity_id, (row_number() OVER (ORDER BY md5('42:' || entity_id), entity_id))::INT AS pick_no, id, user_id, status
FROM current_orders
QUALIFY pick_no <= 100
