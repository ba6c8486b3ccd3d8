SELECT o.id AS order_id,
       count(p.id) AS attempts,
       count(*) FILTER (p.status = 'failed') AS failed_attempts,
       coalesce(sum(amount) FILTER (p.status = 'succeeded'), 0)::DECIMAL(18, 2) AS collected,
       coalesce(sum(amount) FILTER (p.status = 'refunded'), 0)::DECIMAL(18, 2) AS refunded,
       (total - collected)::DECIMAL(18, 2) AS balance,
       last(method ORDER BY paid_at, p.id) AS last_method,
       o.status IN ('paid', 'shipped', 'delivered') AND count(*) FILTER (p.status = 'succeeded') = 0
           AS missing_payment
FROM sales_orders o LEFT JOIN payments p ON p.order_id = o.id
GROUP BY o.id, o.status, total
