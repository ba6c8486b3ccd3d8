SELECT l.id AS line_id, product_id, 'out' AS kind, quantity,
       concat('Venta - Pedido #', order_id) AS reason, order_id, ordered_at AS moved_at
FROM order_lines l JOIN sales_orders o ON o.id = order_id
