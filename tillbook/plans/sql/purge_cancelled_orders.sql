WITH reached (table_name, row_id, order_id, action) AS (
    SELECT 'sales_orders', id, id, 'deleted' FROM sales_orders
    UNION ALL SELECT 'order_lines', id, order_id, 'deleted' FROM order_lines
    UNION ALL SELECT 'payments', id, order_id, 'deleted' FROM payments
    UNION ALL SELECT 'order_audit', id, order_id, 'deleted' FROM order_audit
    UNION ALL SELECT 'stock_movements', id, order_id, 'unlinked' FROM stock_movements
)
SELECT * FROM reached WHERE order_id IN (SELECT id FROM sales_orders WHERE status = 'cancelled')
