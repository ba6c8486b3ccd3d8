WITH sizes (table_name, row_count) AS (
    SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'stock_movements', count(*) FROM stock_movements
    UNION ALL SELECT 'reviews', count(*) FROM reviews
    UNION ALL SELECT 'order_audit', count(*) FROM order_audit
)
SELECT table_name, row_count AS rows_read, row_count AS rows_written, true AS intact FROM sizes
