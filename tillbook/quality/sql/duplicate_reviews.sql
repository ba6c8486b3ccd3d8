SELECT product_id, customer_id,
       count(*) AS review_count,
       last(id ORDER BY reviewed_at, id) AS latest_review_id,
       count(DISTINCT rating) > 1 AS ratings_differ
FROM reviews
GROUP BY product_id, customer_id
HAVING review_count > 1
