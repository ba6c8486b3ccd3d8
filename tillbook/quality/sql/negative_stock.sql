SELECT p.id AS product_id, sku, stock,
       sum(if(kind = 'in', 1, -1) * quantity::BIGINT)::BIGINT AS ledger_net
FROM products p LEFT JOIN stock_movements m ON m.product_id = p.id
GROUP BY p.id, sku, stock
HAVING stock < 0 OR ledger_net < 0
