-- Percentages are cut off after three places in whole numbers, and then rounded by the cast.
WITH sold AS (
    SELECT product_id, category_id,
           sum(quantity * unit_price) AS revenue,
           sum(quantity * cost) AS cost_of_goods,
           sum(quantity * (unit_price - cost)) AS margin
    FROM order_lines
    JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
    JOIN products p ON p.id = product_id
    GROUP BY ALL
)
SELECT product_id, category_id,
       revenue::DECIMAL(18, 2) AS revenue,
       cost_of_goods::DECIMAL(18, 2) AS cost_of_goods,
       margin::DECIMAL(18, 2) AS margin,
       (((margin * 10000000)::HUGEINT // nullif((revenue * 100)::HUGEINT, 0))::BIGINT
           * 0.001)::DECIMAL(18, 2) AS margin_pct,
       (((sum(margin) OVER category * 10000000)::HUGEINT
           // nullif((sum(revenue) OVER category * 100)::HUGEINT, 0))::BIGINT
           * 0.001)::DECIMAL(18, 2) AS category_margin_pct
FROM sold
WINDOW category AS (PARTITION BY category_id)
