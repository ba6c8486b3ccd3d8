WITH sizes AS (SELECT count(*) AS size FROM products GROUP BY category_id)
SELECT 'categories_used' AS check_name, count(*) AS observed, count(*) > 5 AS passed FROM sizes
UNION ALL
SELECT 'largest_category', coalesce(max(size), 0) AS n, n < 200 FROM sizes
