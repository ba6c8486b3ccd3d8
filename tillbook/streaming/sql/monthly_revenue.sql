SELECT date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
       count(*) AS line_count,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue,
       (sum(revenue) OVER (ORDER BY month))::DECIMAL(18, 2) AS cumulative_revenue
FROM order_lines JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
GROUP BY month
ORDER BY month
