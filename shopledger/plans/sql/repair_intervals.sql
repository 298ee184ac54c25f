FROM (
    SELECT table_name, id, entity_id, valid_from, v.valid_until AS old_valid_until,
           coalesce(lead(valid_from) OVER (PARTITION BY table_name, entity_id ORDER BY valid_from, id),
                    if(v.valid_until < valid_from, valid_from, v.valid_until)) AS valid_until
    FROM all_versions v
)
WHERE valid_until IS DISTINCT FROM old_valid_until
