FROM item_versions
WHERE valid_from <= TIMESTAMP '2025-07-01' AND coalesce(valid_until, 'infinity') > TIMESTAMP '2025-07-01'
QUALIFY id = max(id) OVER (PARTITION BY entity_id)
