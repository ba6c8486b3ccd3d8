SELECT id, order_id, product_id, quantity, unit_price FROM order_lines WHERE product_id = 55
