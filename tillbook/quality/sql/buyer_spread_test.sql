SELECT 'buyers' AS check_name, count(DISTINCT customer_id) AS observed, observed > 100 AS passed
FROM sales_orders
