SELECT o.id AS order_id,
       total AS old_total,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(18, 2) AS new_total,
       new_total <> total AS changed
FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.id
GROUP BY o.id, total
