WITH buyers AS (
    SELECT customer_id, name, country, sum(total) AS spend
    FROM sales_orders JOIN customers c ON c.id = customer_id
    GROUP BY ALL
),
countries AS (SELECT country, sum(spend) AS spend, count(*) AS buyers FROM buyers GROUP BY country)
SELECT customer_id, name, b.country,
       b.spend::DECIMAL(18, 2) AS total_spend,
       (((c.spend * 1000)::HUGEINT // c.buyers)::BIGINT * 0.001)::DECIMAL(18, 2) AS country_avg
FROM buyers b JOIN countries c ON b.country IS NOT DISTINCT FROM c.country
WHERE b.spend * c.buyers > c.spend
ORDER BY b.country NULLS LAST, total_spend DESC, customer_id
