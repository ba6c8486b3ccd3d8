WITH log AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, id) AS step
    FROM order_audit
    WHERE order_id IN (SELECT id FROM sales_orders)
),
steps AS (
    SELECT o.id AS order_id, 0 AS step, if(log.id IS NULL, status, old_status) AS status,
           ordered_at AS valid_from
    FROM sales_orders o LEFT JOIN log ON log.order_id = o.id AND log.step = 1
    UNION ALL
    SELECT order_id, step, new_status, changed_at FROM log
)
SELECT order_id, step::INTEGER AS step, status, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY step) AS valid_to,
       epoch_us(valid_to) - epoch_us(valid_from) AS duration_us
FROM steps
