-- Percentages are cut off after three places in whole numbers, and then rounded by the cast.
WITH months AS (
    SELECT country,
           date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
           (sum(quantity * unit_price) * 100)::HUGEINT AS cents
    FROM order_lines
    JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
    JOIN customers c ON c.id = customer_id
    GROUP BY ALL
),
trend AS (
    SELECT *,
           sum(cents) OVER earlier AS cents_so_far,
           lag(cents) OVER earlier AS previous,
           sum(cents) OVER (PARTITION BY month) AS month_cents
    FROM months
    WINDOW earlier AS (PARTITION BY country ORDER BY month)
)
SELECT country, month,
       (cents::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue,
       (cents_so_far::BIGINT * 0.01)::DECIMAL(18, 2) AS cumulative_revenue,
       (((cents - previous) * 100000 // nullif(previous, 0))::BIGINT * 0.001)::DECIMAL(18, 2)
           AS pct_change,
       ((cents * 100000 // nullif(month_cents, 0))::BIGINT * 0.001)::DECIMAL(18, 2) AS share_pct
FROM trend
