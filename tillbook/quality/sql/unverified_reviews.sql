WITH bought AS (
    SELECT product_id, customer_id FROM order_lines JOIN sales_orders o ON o.id = order_id
)
SELECT id AS review_id, product_id, customer_id, rating, reviewed_at
FROM reviews ANTI JOIN bought USING (product_id, customer_id)
