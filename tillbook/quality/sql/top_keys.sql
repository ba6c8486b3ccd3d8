WITH keys (list_name, key_id) AS (
    SELECT 'customers_by_orders', customer_id FROM sales_orders
    UNION ALL SELECT 'products_by_lines', product_id FROM order_lines
    UNION ALL SELECT 'categories_by_products', category_id FROM products
)
SELECT list_name,
       (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, key_id))::INTEGER
           AS position,
       key_id,
       count(*) AS row_count
FROM keys
GROUP BY list_name, key_id
QUALIFY position <= 10 OR list_name = 'categories_by_products'
