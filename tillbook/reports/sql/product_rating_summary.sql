SELECT product_id,
       count(*) AS review_count,
       count(comment) AS comment_count,
       count(*) FILTER (rating = 1) AS stars_1,
       count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3,
       count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       ((sum(rating) * 1000 // count(*))::BIGINT * 0.001)::DECIMAL(7, 2) AS avg_rating,
       (SELECT ((sum(rating) * 1000 // count(*))::BIGINT * 0.001)::DECIMAL(7, 2) FROM reviews)
           AS overall_avg_rating
FROM reviews
GROUP BY product_id
