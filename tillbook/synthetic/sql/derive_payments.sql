WITH drawn AS (
    SELECT *, [
        ('0x' || md5('42:payments:' || name || ':' || id)[:15])::BIGINT
        FOR name IN ['method', 'status', 'paid_at']
    ] AS bits
    FROM sales_orders
    WHERE total > 0
)
SELECT id AS order_id,
       drawn.status AS order_status,
       total AS amount,
       ['credit_card', 'debit_card', 'bank_transfer', 'cash'][1 + bits[1] % 4] AS method,
       CASE
           WHEN drawn.status IN ('paid', 'shipped', 'delivered') THEN 'succeeded'
           WHEN drawn.status = 'cancelled' THEN ['failed', 'refunded'][1 + bits[2] % 2]
           ELSE 'pending'
       END AS status,
       ordered_at + to_microseconds(bits[3] % (2 * 86400000000)) AS paid_at
FROM drawn
