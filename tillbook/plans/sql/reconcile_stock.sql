WITH merged AS (
    SELECT p.id AS product_id,
           stock AS old_stock,
           sum(if(kind = 'in', 1, -1) * quantity::BIGINT)::BIGINT AS ledger_net,
           coalesce(ledger_net, stock) AS new_stock,
           new_stock < 0 AS overdrawn
    FROM products p LEFT JOIN stock_movements m ON m.product_id = p.id
    GROUP BY p.id, stock
)
SELECT *, NOT bool_or(overdrawn) OVER () AS applied FROM merged
