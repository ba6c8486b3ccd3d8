SELECT 'customers' AS check_name, count(*) AS observed, count(*) = 500 AS passed FROM customers
UNION ALL SELECT 'products', count(*), count(*) = 200 FROM products
UNION ALL SELECT 'sales_orders', count(*), count(*) = 2000 FROM sales_orders
UNION ALL SELECT 'categories', count(*), count(*) = 16 FROM categories
