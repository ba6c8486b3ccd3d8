WITH RECURSIVE reached AS (
    SELECT id, [id] AS chain FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, list_prepend(child.id, reached.chain)
    FROM reached JOIN categories child ON child.parent_id = reached.id
)
SELECT id AS category_id,
       unnest(chain) AS ancestor_id,
       (generate_subscripts(chain, 1) - 1)::INTEGER AS distance,
       chain[-1] AS root_id
FROM reached
