WITH demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_out
    FROM stock_movements
    WHERE kind <> 'in'
      AND moved_at > (SELECT max(moved_at) FROM stock_movements) - INTERVAL (90 * 24) HOUR
    GROUP BY product_id
    HAVING units_out > 0
)
SELECT product_id, sku, stock, units_out,
       (stock::BIGINT * 90000 // units_out * 0.001)::DECIMAL(18, 2) AS days_of_cover,
       (units_out * 30 + 89) // 90 - stock AS units_to_order
FROM demand JOIN products ON id = product_id
WHERE active AND units_to_order > 0
