WITH sums AS (
    SELECT order_id, sum(quantity * unit_price)::DECIMAL(18, 2) AS line_sum, count(*) AS line_count
    FROM order_lines
    GROUP BY order_id
)
SELECT order_id, total, line_sum, (total - line_sum)::DECIMAL(18, 2) AS difference, line_count
FROM sums JOIN sales_orders ON id = order_id
WHERE total <> line_sum
