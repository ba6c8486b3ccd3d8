WITH sold AS (
    SELECT product_id,
           sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
    FROM order_lines
    GROUP BY product_id
)
SELECT category_id, c.name AS category, product_id, p.name AS product, units_sold, revenue,
       (rank() OVER (PARTITION BY category_id ORDER BY revenue DESC))::INTEGER AS category_rank
FROM sold
JOIN products p ON p.id = product_id
JOIN categories c ON c.id = category_id
ORDER BY category, category_rank, product_id
