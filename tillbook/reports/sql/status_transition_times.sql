-- Means are cut off after three places in whole numbers, and then rounded by the cast.
WITH steps AS (
    SELECT old_status, new_status,
           epoch_us(changed_at) - epoch_us(coalesce(
               lag(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, a.id), ordered_at
           )) AS waited_us
    FROM order_audit a JOIN sales_orders o ON o.id = order_id
)
SELECT old_status, new_status, count(*) AS transitions,
       ((sum(waited_us) // (count(*) * 3600000))::BIGINT * 0.001)::DECIMAL(18, 2) AS mean_hours,
       (max(waited_us) // 3600000 * 0.001)::DECIMAL(18, 2) AS longest_hours
FROM steps
GROUP BY ALL
