WITH latest AS (
    SELECT order_id, arg_max(status, seq) AS new_status
    FROM order_updates
    WHERE (total IS NULL OR total >= 0)
      AND status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
    GROUP BY order_id
)
SELECT order_id, status AS old_status, new_status,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS changed_at
FROM latest JOIN sales_orders ON id = order_id
WHERE status <> new_status
