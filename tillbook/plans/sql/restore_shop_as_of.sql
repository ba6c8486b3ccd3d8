WITH cutoff AS (SELECT TIMESTAMPTZ '2024-07-01 00:00:00+00' AS instant),
kept_orders AS (
    SELECT id,
           coalesce(
               (SELECT new_status FROM order_audit a
                WHERE order_id = o.id AND changed_at < (FROM cutoff)
                ORDER BY changed_at DESC, a.id DESC LIMIT 1),
               (SELECT old_status FROM order_audit a WHERE order_id = o.id ORDER BY changed_at, a.id LIMIT 1),
               status
           ) AS status
    FROM sales_orders o
    WHERE ordered_at < (FROM cutoff)
),
nets AS (
    SELECT product_id AS id,
           sum(if(moved_at < (FROM cutoff), if(kind = 'in', 1, -1) * quantity::BIGINT, 0)) AS net
    FROM stock_movements
    GROUP BY product_id
)
SELECT 'sales_orders' AS table_name, id AS row_id, status AS restored_status, NULL::BIGINT AS restored_stock
FROM kept_orders
UNION ALL
SELECT 'products', id, NULL, coalesce(net, stock)::BIGINT
FROM products LEFT JOIN nets USING (id)
WHERE created_at < (FROM cutoff)
UNION ALL SELECT 'order_lines', id, NULL, NULL FROM order_lines WHERE order_id IN (SELECT id FROM kept_orders)
UNION ALL SELECT 'categories', id, NULL, NULL FROM categories WHERE created_at < (FROM cutoff)
UNION ALL SELECT 'customers', id, NULL, NULL FROM customers WHERE registered_at < (FROM cutoff)
UNION ALL SELECT 'payments', id, NULL, NULL FROM payments WHERE paid_at < (FROM cutoff)
UNION ALL SELECT 'stock_movements', id, NULL, NULL FROM stock_movements WHERE moved_at < (FROM cutoff)
UNION ALL SELECT 'reviews', id, NULL, NULL FROM reviews WHERE reviewed_at < (FROM cutoff)
UNION ALL SELECT 'order_audit', id, NULL, NULL FROM order_audit WHERE changed_at < (FROM cutoff)
