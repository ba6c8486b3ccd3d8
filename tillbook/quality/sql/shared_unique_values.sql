WITH keyed AS (
    SELECT 'products' AS table_name, 'sku' AS rule, id, sku AS value FROM products
    UNION ALL
    SELECT 'customers', 'email', id, email FROM customers
    UNION ALL
    SELECT 'reviews', 'product_customer', id, product_id || '/' || customer_id FROM reviews
)
SELECT table_name, rule, id AS row_id, min(id) OVER same AS first_id, count(*) OVER same AS copies
FROM keyed
WINDOW same AS (PARTITION BY table_name, value)
QUALIFY copies > 1
