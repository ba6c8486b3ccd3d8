WITH live AS (
    SELECT customer_id, total, timezone('UTC', ordered_at)::DATE AS day
    FROM sales_orders
    WHERE status <> 'cancelled'
)
SELECT customer_id,
       ((SELECT max(day) FROM live) - max(day))::INTEGER AS recency_days,
       count(*) AS order_count,
       sum(total)::DECIMAL(18, 2) AS spend
FROM live
GROUP BY customer_id
