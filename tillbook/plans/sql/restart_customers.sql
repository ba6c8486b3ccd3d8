SELECT 'customers' AS table_name, count(DISTINCT email) AS row_count
FROM customers
WHERE length(email) <= 150 AND length(name) <= 150 AND coalesce(length(country), 0) <= 60
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT unnest(
    ['sales_orders', 'order_lines', 'payments', 'stock_movements', 'reviews', 'order_audit']
), 0
