WITH cohorts AS (
    SELECT id AS customer_id,
           date_trunc('month', timezone('UTC', registered_at))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers
)
SELECT cohort_month,
       date_diff('month', cohort_month, timezone('UTC', ordered_at)::DATE)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS buyers,
       count(*) AS order_count,
       sum(total)::DECIMAL(18, 2) AS spend,
       (count(DISTINCT customer_id) * 100000 // cohort_size * 0.001)::DECIMAL(5, 2) AS buyer_pct
FROM sales_orders JOIN cohorts USING (customer_id)
WHERE status <> 'cancelled'
GROUP BY cohort_month, months_since, cohort_size
