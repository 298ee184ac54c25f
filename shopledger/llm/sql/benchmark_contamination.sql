WITH
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
windows AS (
    SELECT id AS item_id, n, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM (SELECT *, least(13, len(words)) AS n FROM worded WHERE is_item AND len(words) > 0)
),
passages AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM worded, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
),
hits AS (SELECT id, item_id, unnest(range(start, start + n)) AS place FROM passages JOIN windows USING (n, passage)),
found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(found.n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
