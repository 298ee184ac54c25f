WITH signs AS (
    SELECT entity_id, valid_from AS stamp FROM user_versions
    UNION ALL SELECT user_id, valid_from FROM order_versions
    UNION ALL SELECT entity_id, chg_at FROM user_feed
    UNION ALL SELECT user_id, chg_at FROM order_feed
), activity AS (
    SELECT entity_id, max(stamp) AS last_active_at, max(stamp) < TIMESTAMP '2025-01-01' AS erased FROM signs GROUP BY ALL
)
SELECT id, entity_id, if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
       if(erased, NULL, email) AS email, if(erased, NULL, telephone) AS telephone,
       age, gender, city, registration_date, valid_from, valid_until, last_active_at, erased
FROM user_versions JOIN activity USING (entity_id)
