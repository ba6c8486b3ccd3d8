SELECT id, sku, stock, p.active AND stock <> 0 AS active, p.active AND stock = 0 AS changed
FROM products p
