SELECT order_id, l.id AS line_id, product_id, quantity, unit_price,
       customer_id, status AS order_status, total, ordered_at
FROM order_lines l JOIN sales_orders o ON o.id = order_id
