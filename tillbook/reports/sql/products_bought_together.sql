WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
),
items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count FROM baskets)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS orders_both,
       a.order_count AS orders_a,
       b.order_count AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets)
           / (a.order_count::DOUBLE * b.order_count) AS lift
FROM items a
JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.order_count, b.order_count
HAVING count(*) >= 2
