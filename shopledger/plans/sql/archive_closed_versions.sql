SELECT table_name, coalesce(strftime(valid_until, '%Y-%m'), 'current') AS segment, count(*) AS row_count,
       count(DISTINCT entity_id) AS entities, min(id) AS min_id, max(id) AS max_id, min(valid_from) AS first_valid_from
FROM all_versions
GROUP BY ALL
