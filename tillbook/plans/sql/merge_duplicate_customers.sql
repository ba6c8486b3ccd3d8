SELECT id AS customer_id, email, name, country, registered_at,
       first(id) OVER (PARTITION BY lower(trim(email, ' ')) ORDER BY registered_at, id)
           AS survivor_id,
       (SELECT count(*) FROM sales_orders o WHERE o.customer_id = customers.id) AS orders_moved
FROM customers
WHERE trim(email, ' ') <> ''
QUALIFY survivor_id <> id
