SELECT id, sku, name, category_id, price, cost, stock, active, created_at
FROM products
WHERE category_id = 7
