WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 10) AS size FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM items
), passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest(list_transform(range(1, len(words) - size + 2),
               lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM texts, (SELECT DISTINCT size FROM items) WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
          FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL
