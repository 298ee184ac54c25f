SELECT id, entity_id, row_number() OVER chain AS version_no, count(*) OVER (PARTITION BY entity_id) AS versions,
       lag(id) OVER chain AS previous_id, lead(id) OVER chain AS next_id, version_no = versions AS is_latest
FROM user_versions
WINDOW chain AS (PARTITION BY entity_id ORDER BY id)
