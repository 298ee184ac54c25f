SELECT * EXCLUDE (base) FROM applied_users WHERE base = 'stored'
