WITH charged AS (
    SELECT product_id, ordered_at, l.id, unit_price, quantity,
           unit_price IS DISTINCT FROM
               lag(unit_price) OVER (PARTITION BY product_id ORDER BY ordered_at, l.id)
               AS starts_run
    FROM order_lines l JOIN sales_orders o ON o.id = order_id
),
runs AS (
    SELECT *,
           count(*) FILTER (starts_run) OVER (PARTITION BY product_id ORDER BY ordered_at, id)
               AS run_no
    FROM charged
)
SELECT product_id, run_no, unit_price,
       min(ordered_at) AS first_sold_at,
       max(ordered_at) AS last_sold_at,
       count(*) AS line_count,
       sum(quantity)::BIGINT AS units
FROM runs
GROUP BY ALL
