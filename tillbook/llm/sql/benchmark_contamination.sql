WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
         AS given(is_item, id, text)
),
positions AS (
    SELECT is_item, id, len(words) AS n_words, unnest(range(len(words))) AS position, unnest(words) AS word
    FROM texts
),
onward AS (
    SELECT *, list(word) OVER (
               PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS next_words
    FROM positions
),
item_windows AS (
    SELECT id AS item_id, len(next_words) AS size, array_to_string(next_words, ' ') AS phrase
    FROM onward
    WHERE is_item AND len(next_words) = least(n_words, 10)
),
document_windows AS (
    SELECT id, position, size, array_to_string(next_words[:size], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(next_words)
    WHERE NOT is_item
),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(position, position + size)) AS hit
    FROM document_windows JOIN item_windows USING (size, phrase)
)
SELECT id AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
