SELECT * EXCLUDE (base) FROM applied_items WHERE base = 'stored'
