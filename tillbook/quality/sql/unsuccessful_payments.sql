SELECT p.id AS payment_id, order_id, o.status AS order_status, p.status AS payment_status,
       order_id IN (SELECT order_id FROM payments WHERE status = 'succeeded') AS has_success
FROM payments p JOIN sales_orders o ON o.id = order_id
WHERE p.status <> 'succeeded' AND o.status IN ('paid', 'shipped', 'delivered')
