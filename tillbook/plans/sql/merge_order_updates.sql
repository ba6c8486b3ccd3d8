WITH valid AS (
    SELECT DISTINCT * FROM order_updates
    WHERE (total IS NULL OR total >= 0)
      AND (status IS NULL OR status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'))
)
SELECT o.id AS order_id,
       customer_id,
       coalesce(last(u.status ORDER BY seq) FILTER (u.status IS NOT NULL), o.status) AS status,
       coalesce(last(u.total ORDER BY seq) FILTER (u.total IS NOT NULL), o.total) AS total,
       ordered_at,
       count(seq) AS updates_applied
FROM sales_orders o LEFT JOIN valid u ON u.order_id = o.id
GROUP BY o.id, customer_id, o.status, o.total, ordered_at
