WITH deliveries AS (
    SELECT id, product_id, moved_at, quantity,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY moved_at DESC, id DESC) - quantity
               AS delivered_later
    FROM stock_movements
    WHERE kind = 'in' AND quantity > 0
),
nets AS (
    SELECT product_id, sum(if(kind = 'in', 1, -1) * quantity::BIGINT) AS net
    FROM stock_movements
    GROUP BY product_id
)
SELECT d.id AS movement_id, product_id, moved_at,
       (timezone('UTC', (SELECT max(moved_at) FROM stock_movements))::DATE
           - timezone('UTC', moved_at)::DATE)::INTEGER AS age_days,
       least(quantity, net - delivered_later)::BIGINT AS units_left,
       (units_left * cost::DECIMAL(28, 2))::DECIMAL(18, 2) AS value_left
FROM deliveries d JOIN nets USING (product_id) JOIN products p ON p.id = product_id
WHERE net > delivered_later
