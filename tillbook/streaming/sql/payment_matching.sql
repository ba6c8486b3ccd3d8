SELECT p.id AS payment_id, order_id, customer_id, amount,
       epoch_us(paid_at) - epoch_us(ordered_at) AS delay_us
FROM payments p JOIN sales_orders o ON o.id = order_id
WHERE p.status = 'succeeded' AND paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 48 HOUR
