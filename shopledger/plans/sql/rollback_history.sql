SELECT table_name, id, entity_id, valid_from,
       if(v.valid_until <= TIMESTAMP '2025-12-01', v.valid_until, NULL) AS valid_until,
       coalesce(v.valid_until > TIMESTAMP '2025-12-01', false) AS reopened
FROM all_versions v
WHERE valid_from <= TIMESTAMP '2025-12-01'
