WITH RECURSIVE transitions AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS longest
    FROM (SELECT DISTINCT order_id, old_status, new_status FROM order_audit)
    WHERE order_id IS NOT NULL
),
walks AS (
    SELECT order_id, old_status AS status, new_status AS reached, 1 AS steps FROM transitions
    UNION
    SELECT order_id, status, new_status, steps + 1
    FROM walks JOIN transitions USING (order_id)
    WHERE old_status = reached AND steps < longest
)
SELECT order_id, status, min(steps) AS steps FROM walks WHERE reached = status GROUP BY ALL
