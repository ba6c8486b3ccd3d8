WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT a.vec_id AS anchor_id, r.vec_id AS id, a.label = r.label AS agrees,
           list_inner_product(a.vector, r.vector)::BIGINT AS score
    FROM vectors a JOIN vectors r ON a.vec_id <> r.vec_id
    WHERE a.vec_id % 50 = 0
),
positives AS (
    FROM scores
    WHERE agrees
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id,
       p.id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INTEGER AS rank,
       n.id AS negative_id,
       p.score AS positive_score,
       n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.agrees AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
