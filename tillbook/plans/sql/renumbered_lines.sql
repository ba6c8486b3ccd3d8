WITH numbered AS (
    SELECT id, row_number() OVER (ORDER BY ordered_at, id) AS new_id FROM sales_orders
)
SELECT l.id AS old_line_id,
       row_number() OVER (ORDER BY new_id, l.id) AS new_line_id,
       order_id AS old_order_id,
       new_id AS new_order_id
FROM order_lines l JOIN numbered o ON o.id = order_id
