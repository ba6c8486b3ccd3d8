WITH RECURSIVE reached AS (
    SELECT id, [id] AS chain FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, list_prepend(child.id, reached.chain)
    FROM reached JOIN categories child ON child.parent_id = reached.id
),
subtrees AS (SELECT unnest(chain) AS top_id, id AS member_id FROM reached)
SELECT r.id AS category_id,
       len(r.chain)::INTEGER AS level,
       coalesce(sum(quantity * unit_price) FILTER (member_id = r.id), 0)::DECIMAL(18, 2)
           AS own_revenue,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS subtree_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS subtree_units,
       count(DISTINCT p.id) AS subtree_products
FROM reached r
JOIN subtrees ON top_id = r.id
LEFT JOIN products p ON p.category_id = member_id
LEFT JOIN order_lines l ON l.product_id = p.id
GROUP BY r.id, len(r.chain)
