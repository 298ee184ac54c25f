FROM current_items WHERE order_id NOT IN (SELECT entity_id FROM order_ends WHERE base = 'stored')
