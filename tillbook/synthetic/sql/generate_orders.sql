WITH drawn AS (
    SELECT id, [
        ('0x' || md5('42:sales_orders:' || name || ':' || id)[:15])::BIGINT
        FOR name IN ['customer_id', 'status', 'ordered_at']
    ] AS bits
    FROM (SELECT row_number() OVER () AS id FROM sales_orders)
)
SELECT drawn.id,
       c.id AS customer_id,
       ['pending', 'paid', 'shipped', 'delivered', 'cancelled'][1 + bits[2] % 5] AS status,
       0::DECIMAL(10, 2) AS total,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_microseconds(1 + bits[3] % (365 * 86400000000))
           AS ordered_at
FROM drawn
JOIN (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM customers) c
  ON place = bits[1] % (SELECT nullif(count(*), 0) FROM customers)
