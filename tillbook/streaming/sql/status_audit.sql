WITH valid AS (
    SELECT DISTINCT * FROM order_updates
    WHERE (total IS NULL OR total >= 0)
      AND status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
)
SELECT seq, order_id,
       lag(u.status, 1, o.status) OVER (PARTITION BY order_id ORDER BY seq) AS old_status,
       u.status AS new_status, changed_at
FROM valid u JOIN sales_orders o ON o.id = order_id
QUALIFY old_status <> new_status
