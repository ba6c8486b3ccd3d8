WITH ledger AS (
    SELECT product_id, order_id, if(kind = 'in', 1, -1) * quantity::BIGINT AS change
    FROM stock_movements
),
of_sales AS (
    SELECT product_id, order_id, -sum(change) AS change
    FROM (FROM ledger UNION ALL SELECT product_id, order_id, quantity FROM order_lines) moved
    WHERE order_id IN (SELECT id FROM sales_orders) AND product_id IN (SELECT id FROM products)
    GROUP BY ALL
    HAVING sum(moved.change) <> 0
),
nets AS (
    SELECT product_id, sum(change) AS net
    FROM (FROM ledger UNION ALL FROM of_sales)
    WHERE product_id IN (SELECT id FROM products)
    GROUP BY product_id
),
corrections AS (FROM of_sales UNION ALL SELECT product_id, NULL, -net FROM nets WHERE net < 0)
SELECT (SELECT coalesce(max(id), 0) FROM stock_movements)
           + row_number() OVER (ORDER BY product_id, order_id NULLS LAST) AS movement_id,
       product_id,
       order_id,
       if(change > 0, 'in', 'out') AS kind,
       abs(change)::BIGINT AS quantity,
       greatest(net, 0)::BIGINT AS final_stock,
       greatest(max(abs(change)) OVER (), (SELECT max(net) FROM nets)) <= 2147483647 AS applied
FROM corrections JOIN nets USING (product_id)
