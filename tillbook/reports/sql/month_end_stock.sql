WITH flows AS (
    SELECT product_id,
           date_trunc('month', timezone('UTC', moved_at))::DATE AS month,
           sum(if(kind = 'in', quantity, 0)) AS inflow,
           sum(if(kind = 'in', 0, quantity)) AS outflow
    FROM stock_movements
    GROUP BY ALL
),
last_month AS (SELECT max(month) FROM flows),
calendar AS (
    SELECT product_id,
           unnest(generate_series(min(month), (FROM last_month), INTERVAL 1 MONTH))::DATE AS month
    FROM flows
    GROUP BY product_id
)
SELECT product_id, month,
       coalesce(inflow, 0)::BIGINT AS units_in,
       coalesce(outflow, 0)::BIGINT AS units_out,
       (sum(inflow - outflow) OVER (PARTITION BY product_id ORDER BY month))::BIGINT
           AS closing_stock,
       (closing_stock * cost)::DECIMAL(18, 2) AS stock_value
FROM calendar
LEFT JOIN flows USING (product_id, month)
JOIN products p ON p.id = product_id
