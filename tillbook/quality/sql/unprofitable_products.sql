SELECT id AS product_id, sku, price, cost, (cost - price)::DECIMAL(18, 2) AS excess
FROM products
WHERE cost >= price
