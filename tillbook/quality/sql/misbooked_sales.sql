WITH sold AS (
    SELECT order_id, product_id, count(*) AS n, sum(quantity) AS units FROM order_lines GROUP BY ALL
),
booked AS (
    SELECT order_id, product_id, count(*) AS n, sum(quantity) AS units
    FROM stock_movements
    WHERE kind = 'out' AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, product_id,
       coalesce(sold.n, 0) AS line_count,
       coalesce(booked.n, 0) AS movement_count,
       coalesce(sold.units, 0)::BIGINT AS line_units,
       coalesce(booked.units, 0)::BIGINT AS movement_units
FROM sold FULL JOIN booked USING (order_id, product_id)
WHERE line_count <> movement_count OR line_units <> movement_units
