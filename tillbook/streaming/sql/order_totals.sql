SELECT o.id AS order_id, count(l.id) AS line_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS total
FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.id
GROUP BY o.id
