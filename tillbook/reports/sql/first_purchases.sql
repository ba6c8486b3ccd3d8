SELECT product_id, customer_id, l.id AS line_id, order_id, ordered_at, quantity, unit_price,
       count(*) OVER (PARTITION BY product_id, customer_id) AS purchase_count
FROM order_lines l JOIN sales_orders o ON o.id = order_id
QUALIFY row_number() OVER (PARTITION BY product_id, customer_id ORDER BY ordered_at, l.id) = 1
