WITH RECURSIVE pairs AS (
    SELECT DISTINCT one.product_id AS source, other.product_id
    FROM order_lines one JOIN order_lines other USING (order_id)
    WHERE other.product_id IS NOT NULL
),
-- A walk could go on for ever, so it is ended far beyond the longest shortest one.
walks AS (
    SELECT product_id, 0 AS steps FROM order_lines WHERE product_id = 55
    UNION
    SELECT pairs.product_id, steps + 1
    FROM walks JOIN pairs ON source = walks.product_id
    WHERE steps < 40
)
SELECT product_id, min(steps) AS orders_apart FROM walks GROUP BY product_id
