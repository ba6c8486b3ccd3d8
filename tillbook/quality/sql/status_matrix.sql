SELECT o.status AS order_status, p.status AS payment_status, count(*) AS payment_count,
       (row_number() OVER (ORDER BY
           list_position(['pending', 'paid', 'shipped', 'delivered', 'cancelled'], o.status)
               NULLS LAST,
           o.status,
           list_position(['pending', 'succeeded', 'failed', 'refunded'], p.status) NULLS LAST,
           p.status
       ))::INTEGER AS position
FROM payments p JOIN sales_orders o ON o.id = order_id
GROUP BY o.status, p.status
