WITH balances AS (
    SELECT id AS movement_id, product_id, moved_at,
           if(kind = 'in', 1, -1) * quantity::BIGINT AS delta,
           (sum(delta) OVER (PARTITION BY product_id ORDER BY moved_at, id))::BIGINT AS balance
    FROM stock_movements
)
SELECT *,
       balance < 0
           AND lag(balance, 1, 0) OVER (PARTITION BY product_id ORDER BY moved_at, movement_id) >= 0
           AS went_negative
FROM balances
