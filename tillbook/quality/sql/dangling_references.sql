WITH links (table_name, column_name, row_id, missing_id, parent) AS (
    SELECT 'categories', 'parent_id', id, parent_id, 'categories' FROM categories
    UNION ALL SELECT 'products', 'category_id', id, category_id, 'categories' FROM products
    UNION ALL SELECT 'sales_orders', 'customer_id', id, customer_id, 'customers' FROM sales_orders
    UNION ALL SELECT 'reviews', 'customer_id', id, customer_id, 'customers' FROM reviews
    UNION ALL SELECT 'order_lines', 'product_id', id, product_id, 'products' FROM order_lines
    UNION ALL
    SELECT 'stock_movements', 'product_id', id, product_id, 'products' FROM stock_movements
    UNION ALL SELECT 'reviews', 'product_id', id, product_id, 'products' FROM reviews
    UNION ALL SELECT 'order_lines', 'order_id', id, order_id, 'sales_orders' FROM order_lines
    UNION ALL SELECT 'payments', 'order_id', id, order_id, 'sales_orders' FROM payments
    UNION ALL
    SELECT 'stock_movements', 'order_id', id, order_id, 'sales_orders' FROM stock_movements
    UNION ALL SELECT 'order_audit', 'order_id', id, order_id, 'sales_orders' FROM order_audit
),
ids (parent, missing_id) AS (
    SELECT 'categories', id FROM categories
    UNION ALL SELECT 'customers', id FROM customers
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'sales_orders', id FROM sales_orders
)
SELECT table_name, column_name, row_id, missing_id
FROM links ANTI JOIN ids USING (parent, missing_id)
WHERE missing_id IS NOT NULL
