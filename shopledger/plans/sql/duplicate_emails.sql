SELECT entity_id, email,
       translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
       count(*) OVER (PARTITION BY email_key) AS accounts,
       min(entity_id) OVER (PARTITION BY email_key) AS first_entity_id
FROM current_users
WHERE contains(email, '@')
QUALIFY accounts > 1
