WITH category_sizes AS (SELECT count(*) AS size FROM products GROUP BY category_id),
line_sums AS (
    SELECT order_id AS id, sum(quantity * unit_price) AS line_sum FROM order_lines GROUP BY order_id
),
bought AS (SELECT product_id, customer_id FROM order_lines JOIN sales_orders o ON o.id = order_id),
review_counts AS (SELECT count(*) AS n FROM reviews GROUP BY product_id, customer_id),
checks (check_name, observed, passed) AS (
    SELECT 'customers', count(*), count(*) = 500 FROM customers
    UNION ALL SELECT 'products', count(*), count(*) = 200 FROM products
    UNION ALL SELECT 'sales_orders', count(*), count(*) = 2000 FROM sales_orders
    UNION ALL SELECT 'categories', count(*), count(*) = 16 FROM categories
    UNION ALL SELECT 'roots', count(*), count(*) = 4 FROM categories WHERE parent_id IS NULL
    UNION ALL SELECT 'categories_used', count(*), count(*) > 5 FROM category_sizes
    UNION ALL SELECT 'largest_category', coalesce(max(size), 0) AS n, n < 200 FROM category_sizes
    UNION ALL SELECT 'buyers', count(DISTINCT customer_id) AS n, n > 100 FROM sales_orders
),
offences (check_name, observed) AS (
    SELECT 'dangling_parents', count(*) FROM categories
    WHERE parent_id NOT IN (SELECT id FROM categories)
    UNION ALL
    SELECT 'cost_not_below_price', count(*) FROM products WHERE cost >= price
    UNION ALL
    SELECT 'total_mismatches', count(*) FROM sales_orders JOIN line_sums USING (id)
    WHERE total <> line_sum
    UNION ALL
    SELECT 'unsuccessful_payments', count(*) FROM payments
    WHERE status <> 'succeeded'
      AND order_id IN (SELECT id FROM sales_orders WHERE status IN ('paid', 'shipped', 'delivered'))
    UNION ALL
    SELECT 'duplicate_reviews', count(*) FROM review_counts WHERE n > 1
    UNION ALL
    SELECT 'unverified_reviews', count(*)
    FROM reviews ANTI JOIN bought USING (product_id, customer_id)
    UNION ALL
    SELECT 'movement_surplus', count(*) - (SELECT count(*) FROM order_lines) FROM stock_movements
    WHERE kind = 'out'
)
SELECT * FROM checks
UNION ALL
SELECT *, observed = 0 FROM offences
