SELECT seq,
       (SELECT coalesce(max(id), 0) FROM stock_movements) + row_number() OVER (ORDER BY seq)
           AS movement_id,
       product_id, quantity, moved_at,
       (stock + sum(quantity) OVER (PARTITION BY product_id ORDER BY seq))::BIGINT AS stock_after
FROM (SELECT DISTINCT * FROM movement_feed WHERE kind = 'in' AND quantity > 0)
JOIN products ON id = product_id
