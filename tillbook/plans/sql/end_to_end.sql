WITH sizes (n) AS (
    SELECT count(*) FROM categories
    UNION ALL SELECT count(*) FROM products
    UNION ALL SELECT count(*) FROM customers
    UNION ALL SELECT count(*) FROM sales_orders
    UNION ALL SELECT count(*) FROM order_lines
    UNION ALL SELECT count(*) FROM payments
    UNION ALL SELECT count(*) FROM stock_movements
    UNION ALL SELECT count(*) FROM reviews
    UNION ALL SELECT count(*) FROM order_audit
),
changed AS (
    SELECT o.id, sum(quantity * unit_price) AS line_sum
    FROM sales_orders o LEFT JOIN order_lines ON order_id = o.id
    GROUP BY o.id, total
    HAVING total <> coalesce(sum(quantity * unit_price), 0)
),
months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', ordered_at))
    FROM sales_orders
    WHERE status <> 'cancelled' AND id IN (SELECT order_id FROM order_lines)
),
overdrawn AS (
    SELECT product_id
    FROM stock_movements
    WHERE product_id IN (SELECT id FROM products)
    GROUP BY product_id
    HAVING sum(if(kind = 'in', 1, -1) * quantity::BIGINT) < 0
)
SELECT 1 AS stage_no, 'load' AS stage, sum(n)::BIGINT AS figure FROM sizes
UNION ALL SELECT 2, 'totals', count(*) FROM changed
UNION ALL SELECT 3, 'reports', count(*) FROM months
UNION ALL SELECT 4, 'stock', count(*) FROM overdrawn
UNION ALL SELECT 5, 'layout', count(*) FROM order_lines
UNION ALL SELECT 6, 'tests', if(max(abs(line_sum)) >= 1e8, count(line_sum), 0) FROM changed
