SELECT l.id AS line_id, order_id, date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
       status, customer_id, country, product_id, sku, category_id, g.name AS category, quantity,
       (quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM order_lines l
LEFT JOIN sales_orders o ON o.id = order_id
LEFT JOIN customers c ON c.id = customer_id
LEFT JOIN products p ON p.id = product_id
LEFT JOIN categories g ON g.id = category_id
