WITH good_categories AS (SELECT * FROM categories WHERE length(name) <= 100),
good_customers AS (
    SELECT * FROM customers
    WHERE length(email) <= 150 AND length(name) <= 150 AND coalesce(length(country), 0) <= 60
      AND id IN (SELECT min(id) FROM customers GROUP BY email)
),
good_products AS (
    SELECT * FROM products
    WHERE length(sku) <= 50 AND length(name) <= 200 AND price >= 0 AND cost >= 0 AND stock >= 0
      AND id IN (SELECT min(id) FROM products GROUP BY sku)
      AND category_id IN (SELECT id FROM good_categories)
),
statuses AS (SELECT unnest(['pending', 'paid', 'shipped', 'delivered', 'cancelled'])),
good_orders AS (
    SELECT * FROM sales_orders
    WHERE total >= 0 AND status IN (FROM statuses)
      AND customer_id IN (SELECT id FROM good_customers)
),
good_movements AS (
    SELECT * FROM stock_movements
    WHERE kind IN ('in', 'out') AND quantity > 0 AND coalesce(length(reason), 0) <= 200
      AND product_id IN (SELECT id FROM good_products)
),
loaded (table_name, rows_read, rows_loaded, links_cleared) AS (
    SELECT 'categories', (SELECT count(*) FROM categories), count(*),
           count(parent_id) FILTER (parent_id NOT IN (SELECT id FROM good_categories))
    FROM good_categories
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM customers), count(*), 0 FROM good_customers
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products), count(*), 0 FROM good_products
    UNION ALL
    SELECT 'sales_orders', (SELECT count(*) FROM sales_orders), count(*), 0 FROM good_orders
    UNION ALL
    SELECT 'order_lines', (SELECT count(*) FROM order_lines), count(*), 0 FROM order_lines
    WHERE quantity > 0 AND unit_price >= 0 AND order_id IN (SELECT id FROM good_orders)
      AND product_id IN (SELECT id FROM good_products)
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM payments), count(*), 0 FROM payments
    WHERE amount >= 0 AND method IN ('credit_card', 'debit_card', 'bank_transfer', 'cash')
      AND status IN ('pending', 'succeeded', 'failed', 'refunded')
      AND order_id IN (SELECT id FROM good_orders)
    UNION ALL
    SELECT 'stock_movements', (SELECT count(*) FROM stock_movements), count(*),
           count(order_id) FILTER (order_id NOT IN (SELECT id FROM good_orders))
    FROM good_movements
    UNION ALL
    SELECT 'reviews', (SELECT count(*) FROM reviews), count(*), 0 FROM reviews
    WHERE rating BETWEEN 1 AND 5
      AND id IN (SELECT min(id) FROM reviews GROUP BY product_id, customer_id)
      AND product_id IN (SELECT id FROM good_products)
      AND customer_id IN (SELECT id FROM good_customers)
    UNION ALL
    SELECT 'order_audit', (SELECT count(*) FROM order_audit), count(*), 0 FROM order_audit
    WHERE (old_status IS NULL OR old_status IN (FROM statuses)) AND new_status IN (FROM statuses)
      AND order_id IN (SELECT id FROM good_orders)
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_quarantined,
       links_cleared
FROM loaded
