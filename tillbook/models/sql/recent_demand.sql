WITH sold AS (
    SELECT product_id, quantity, date_trunc('month', timezone('UTC', ordered_at))::DATE AS month
    FROM order_lines JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
)
SELECT id AS product_id,
       coalesce(sum(quantity) FILTER (month = '2024-11-01'), 0)::BIGINT AS previous_units,
       coalesce(sum(quantity) FILTER (month = '2024-12-01'), 0)::BIGINT AS actual_units
FROM products LEFT JOIN sold ON sold.product_id = id
WHERE created_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'
GROUP BY id
