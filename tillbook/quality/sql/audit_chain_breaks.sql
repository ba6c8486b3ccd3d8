WITH log AS (
    SELECT *, lag(new_status) OVER steps AS status_before, lead(id) OVER steps IS NULL AS is_last
    FROM order_audit
    WINDOW steps AS (PARTITION BY order_id ORDER BY changed_at, id)
)
SELECT id AS audit_id, 'gap' AS problem, order_id, status_before AS expected_status,
       old_status AS found_status
FROM log
WHERE status_before IS NOT NULL AND old_status IS DISTINCT FROM status_before
UNION ALL
SELECT log.id, 'stale', order_id, status, new_status
FROM log JOIN sales_orders o ON o.id = order_id
WHERE is_last AND status <> new_status
