WITH cells (table_name, column_name, value) AS (
    SELECT 'categories', 'parent_id', parent_id::VARCHAR FROM categories
    UNION ALL SELECT 'products', 'category_id', category_id::VARCHAR FROM products
    UNION ALL SELECT 'sales_orders', 'customer_id', customer_id::VARCHAR FROM sales_orders
    UNION ALL SELECT 'sales_orders', 'status', status FROM sales_orders
    UNION ALL SELECT 'order_lines', 'order_id', order_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'order_lines', 'product_id', product_id::VARCHAR FROM order_lines
    UNION ALL SELECT 'payments', 'order_id', order_id::VARCHAR FROM payments
    UNION ALL SELECT 'stock_movements', 'product_id', product_id::VARCHAR FROM stock_movements
    UNION ALL SELECT 'reviews', 'customer_id', customer_id::VARCHAR FROM reviews
),
lookup_columns (table_name, column_name) AS (
    VALUES ('categories', 'parent_id'), ('products', 'category_id'),
           ('sales_orders', 'customer_id'), ('sales_orders', 'status'),
           ('order_lines', 'order_id'), ('order_lines', 'product_id'), ('payments', 'order_id'),
           ('stock_movements', 'product_id'), ('reviews', 'customer_id')
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_keys,
       count(value) AS distinct_keys,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS largest_group
FROM lookup_columns
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name
