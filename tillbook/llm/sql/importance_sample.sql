WITH worded AS (
    SELECT row_number() OVER () AS text_no, doc_id, is_target,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT doc_id, false AS is_target, text FROM documents
        UNION ALL
        SELECT NULL, true, text FROM benchmark
    )
),
placed AS (
    SELECT text_no, doc_id, is_target, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
followed AS (
    SELECT doc_id, is_target, word,
           word || ' ' || lead(word) OVER onwards AS pair,
           lead(word, 2) OVER onwards AS third
    FROM placed
    WINDOW onwards AS (PARTITION BY text_no ORDER BY place)
),
runs AS (
    FROM (SELECT doc_id, is_target, unnest([word, pair, pair || ' ' || third]) AS run FROM followed)
    WHERE run IS NOT NULL
),
-- CRC-32, bit by bit: the register starts as all ones, and each byte enters before eight shifts.
-- 3988292384 is the reflected polynomial.
buckets AS (
    SELECT run, xor(4294967295, list_reduce(
               [4294967295] || flatten([
                   [('0x' || digits)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                   FOR digits IN regexp_extract_all(hex(run), '..')
               ]),
               lambda crc, entering: xor(xor(crc, entering) >> 1, (xor(crc, entering) & 1) * 3988292384)
           )) % 10000 AS bucket
    FROM (SELECT DISTINCT run FROM runs)
),
features AS (SELECT doc_id, is_target, bucket FROM runs JOIN buckets USING (run)),
counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features
    GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln(
               (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))
           ))::BIGINT AS gain
    FROM counts
),
weights AS (
    SELECT doc_id, count(*) AS features, sum(gain)::BIGINT AS gains
    FROM features JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
),
scored AS (
    SELECT doc_id,
           len(words) >= 20 AS is_eligible,
           coalesce(weights.features, 0) AS n_features,
           coalesce(weights.gains, 0) AS weight,
           ('0x' || left(sha256('42:' || doc_id), 8))::BIGINT::DOUBLE AS drawn,
           weight + floor(-1000 * ln(-ln((drawn + 0.5) / 4294967296)))::BIGINT AS score
    FROM worded LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score, if(is_eligible AND place <= quota, place, NULL) AS rank
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY is_eligible ORDER BY score DESC, doc_id) AS place,
           5 * count(*) OVER (PARTITION BY is_eligible) // 100 AS quota
    FROM scored
)
