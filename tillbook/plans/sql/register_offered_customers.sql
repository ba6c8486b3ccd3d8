WITH sign_ups AS (
    SELECT seq, max(text) FILTER (column_name = 'email') AS email
    FROM (${intake.offered_values})
    WHERE target = 'customers'
    GROUP BY seq
    HAVING count(problem) = 0
),
known AS (SELECT email, min(id) AS id FROM customers GROUP BY email),
added AS (
    SELECT email,
           (SELECT coalesce(max(id), 0) FROM customers) + row_number() OVER (ORDER BY min(seq)) AS id
    FROM sign_ups ANTI JOIN known USING (email)
    GROUP BY email
)
SELECT seq, email, coalesce(known.id, added.id) AS customer_id, known.id IS NULL AS is_new
FROM sign_ups LEFT JOIN known USING (email) LEFT JOIN added USING (email)
