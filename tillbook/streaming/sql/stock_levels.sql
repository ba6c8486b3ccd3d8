WITH RECURSIVE feed AS (SELECT DISTINCT * FROM movement_feed),
valid AS (
    SELECT seq, product_id, if(kind = 'in', 1, -1) * quantity::BIGINT AS change,
           row_number() OVER (PARTITION BY product_id ORDER BY seq) AS step
    FROM feed
    WHERE kind IN ('in', 'out') AND quantity > 0
),
decided (product_id, step, seq, accepted, stock_after) AS (
    SELECT id, 0::BIGINT, NULL::BIGINT, true, stock::BIGINT FROM products
    UNION ALL
    SELECT v.product_id, v.step, v.seq, change > 0 OR stock_after + change >= 0 AS fits,
           stock_after + if(fits, change, 0)
    FROM decided d JOIN valid v ON v.product_id = d.product_id AND v.step = d.step + 1
)
SELECT seq, feed.product_id, coalesce(accepted, false) AS accepted, stock_after
FROM feed LEFT JOIN decided USING (seq)
