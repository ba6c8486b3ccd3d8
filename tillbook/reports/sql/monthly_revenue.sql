-- The percentage is cut off after three places in whole numbers, and then rounded by the cast.
WITH months AS (
    SELECT date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
           (sum(quantity * unit_price) * 100)::HUGEINT AS cents
    FROM order_lines JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
    GROUP BY ALL
),
trend AS (
    SELECT *, sum(cents) OVER earlier AS cents_so_far, lag(cents) OVER earlier AS previous
    FROM months
    WINDOW earlier AS (ORDER BY month)
)
SELECT month,
       (cents::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue,
       (cents_so_far::BIGINT * 0.01)::DECIMAL(18, 2) AS cumulative_revenue,
       (((cents - previous) * 100000 // nullif(previous, 0))::BIGINT * 0.001)::DECIMAL(18, 2)
           AS pct_change
FROM trend
ORDER BY month
