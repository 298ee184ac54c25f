SELECT table_name, versions, count(*) AS entities, count(*) FILTER (NOT live) AS dropped_entities,
       min(entity_id) AS first_entity_id
FROM (SELECT table_name, entity_id, count(*) AS versions, bool_or(valid_until IS NULL) AS live
      FROM all_versions GROUP BY ALL)
GROUP BY ALL
