WITH RECURSIVE reached AS (
    SELECT id, id AS root_id FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, root_id FROM reached JOIN categories child ON child.parent_id = reached.id
),
monthly AS (
    SELECT root_id,
           date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
           product_id,
           sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
    FROM order_lines
    JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
    JOIN products p ON p.id = product_id
    JOIN reached ON reached.id = category_id
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY root_id, month ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM monthly
QUALIFY revenue_rank <= 3
