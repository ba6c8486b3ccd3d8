WITH requests AS (
    SELECT id,
           (SELECT count(*) FROM order_lines WHERE product_id = p.id) AS blocking_lines,
           (SELECT count(*) FROM stock_movements WHERE product_id = p.id) AS blocking_movements,
           (SELECT count(*) FROM reviews WHERE product_id = p.id) AS review_count
    FROM products p
    WHERE NOT active
)
SELECT id AS product_id, blocking_lines, blocking_movements,
       blocking_lines + blocking_movements = 0 AS deleted,
       if(deleted, review_count, 0) AS reviews_deleted
FROM requests
