SELECT id, customer_id, status, total, ordered_at FROM sales_orders WHERE customer_id = 123
