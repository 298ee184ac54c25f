SELECT export_id, id, entity_id,
       if(json_type(doc, '$.user_id') LIKE '%BIGINT', try_cast(doc ->> '$.user_id' AS BIGINT), NULL) AS user_id,
       if(regexp_full_match(doc ->> '$.order_date', '\d{4}-\d\d-\d\d'), try_cast(doc ->> '$.order_date' AS DATE), NULL)
           AS order_date,
       if(json_type(doc, '$.status') = 'VARCHAR', doc ->> '$.status', NULL) AS status,
       if(json_type(doc, '$.payment_method') = 'VARCHAR', doc ->> '$.payment_method', NULL) AS payment_method,
       if(json_type(doc, '$.shipping_city') = 'VARCHAR', doc ->> '$.shipping_city', NULL) AS shipping_city,
       valid_from, valid_until, problem
FROM exported
WHERE table_name = 'orders'
