SELECT c.id AS customer_id, email, count(r.id) AS reviews_deleted
FROM customers c LEFT JOIN reviews r ON r.customer_id = c.id
WHERE c.id NOT IN (SELECT customer_id FROM sales_orders)
GROUP BY c.id, email
