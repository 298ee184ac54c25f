SELECT * EXCLUDE (base) FROM applied_orders WHERE base = 'stored'
