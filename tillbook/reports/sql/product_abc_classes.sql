-- The share is cut off after three places in whole numbers, and then rounded by the cast.
WITH sold AS (
    SELECT product_id, sum(quantity * unit_price) AS revenue FROM order_lines GROUP BY product_id
),
ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           sum(revenue) OVER () AS total
    FROM sold
    WHERE revenue > 0
)
SELECT product_id, revenue::DECIMAL(18, 2) AS revenue,
       (((so_far * 10000000)::HUGEINT // (total * 100)::HUGEINT)::BIGINT * 0.001)::DECIMAL(18, 2)
           AS cumulative_pct,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS class
FROM ranked
