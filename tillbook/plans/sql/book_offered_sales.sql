WITH RECURSIVE valid AS (
    SELECT seq,
           max(number) FILTER (column_name = 'order_id')::BIGINT AS order_id,
           max(number) FILTER (column_name = 'product_id')::BIGINT AS product_id,
           max(number) FILTER (column_name = 'quantity')::BIGINT AS quantity,
           max(number) FILTER (column_name = 'unit_price')::DECIMAL(19, 2) AS unit_price
    FROM (${intake.offered_values})
    WHERE target = 'order_lines'
    GROUP BY seq
    HAVING count(problem) = 0
),
summed AS (
    SELECT valid.*, coalesce(amount, 0) AS stored_sum,
           stored_sum >= 0
               AND stored_sum + sum(quantity * unit_price) OVER (PARTITION BY order_id) < 100000000
               AS fits
    FROM valid
    LEFT JOIN (
        SELECT order_id, sum(quantity * unit_price) AS amount FROM order_lines GROUP BY order_id
    ) USING (order_id)
),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS step
    FROM summed
    WHERE fits
),
decided (product_id, step, seq, accepted, stock_after) AS (
    SELECT id, 0::BIGINT, NULL::BIGINT, false, stock::BIGINT FROM products
    UNION ALL
    SELECT t.product_id, t.step, t.seq, quantity <= stock_after AS lasts,
           stock_after - if(lasts, quantity, 0)
    FROM decided d JOIN turns t ON t.product_id = d.product_id AND t.step = d.step + 1
),
booked AS (
    SELECT seq, stock_after, row_number() OVER (ORDER BY seq) AS place,
           stored_sum + sum(quantity * unit_price) OVER (PARTITION BY order_id) AS order_total
    FROM turns JOIN decided USING (seq)
    WHERE accepted
)
SELECT seq,
       CASE
           WHEN fits IS NULL THEN 'invalid'
           WHEN NOT fits THEN 'total'
           WHEN place IS NULL THEN 'stock'
           ELSE 'booked'
       END AS outcome,
       (SELECT coalesce(max(id), 0) FROM order_lines) + place AS line_id,
       (SELECT coalesce(max(id), 0) FROM stock_movements) + place AS movement_id,
       stock_after::INTEGER AS stock_after,
       order_total::DECIMAL(10, 2) AS order_total
FROM (SELECT DISTINCT seq FROM intake_rows WHERE target = 'order_lines')
LEFT JOIN summed USING (seq)
LEFT JOIN booked USING (seq)
