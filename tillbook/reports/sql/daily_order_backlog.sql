WITH spells AS (
    SELECT new_status AS status,
           timezone('UTC', changed_at)::DATE AS first_day,
           lead(first_day) OVER (PARTITION BY order_id ORDER BY changed_at, id) AS next_day
    FROM order_audit
),
days AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE AS day
    FROM spells
)
SELECT day, status, count(*) AS order_count
FROM days JOIN spells ON first_day <= day AND day < coalesce(next_day, 'infinity'::DATE)
GROUP BY ALL
