SELECT 'payment_before_order' AS rule, p.id AS row_id, paid_at AS happened_at,
       ordered_at AS not_before
FROM payments p JOIN sales_orders o ON o.id = order_id
WHERE paid_at < ordered_at
UNION ALL
SELECT 'review_before_purchase', r.id, reviewed_at, min(ordered_at)
FROM order_lines l
JOIN sales_orders o ON o.id = order_id
JOIN reviews r ON r.product_id = l.product_id AND r.customer_id = o.customer_id
GROUP BY r.id, reviewed_at
HAVING reviewed_at < min(ordered_at)
UNION ALL
SELECT 'order_before_registration', o.id, ordered_at, registered_at
FROM sales_orders o JOIN customers c ON c.id = customer_id
WHERE ordered_at < registered_at
