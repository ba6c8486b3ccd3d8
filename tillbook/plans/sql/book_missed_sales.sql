WITH missed AS (
    SELECT l.id AS line_id, product_id, quantity, order_id, ordered_at,
           stock - sum(quantity) OVER (PARTITION BY product_id ORDER BY l.id) AS stock_after
    FROM order_lines l
    ANTI JOIN (FROM stock_movements WHERE kind = 'out') USING (order_id, product_id)
    JOIN sales_orders o ON o.id = order_id
    JOIN products p ON p.id = product_id
    WHERE quantity > 0
)
SELECT (SELECT coalesce(max(id), 0) FROM stock_movements) + row_number() OVER (ORDER BY line_id) AS id,
       product_id, 'out' AS kind, quantity, concat('Venta - Pedido #', order_id) AS reason,
       order_id, ordered_at AS moved_at
FROM missed
WHERE stock_after >= 0
