WITH drawn AS (
    SELECT id, [
        ('0x' || md5('42:products:' || name || ':' || id)[:15])::BIGINT
        FOR name IN ['category_id', 'price', 'cost', 'stock', 'active', 'created_at']
    ] AS bits, 1000 + bits[2] % 49001 AS cents
    FROM (SELECT row_number() OVER () AS id FROM products)
)
SELECT drawn.id,
       printf('SKU-%05d', drawn.id) AS sku,
       'Producto Demo ' || drawn.id AS name,
       c.id AS category_id,
       (cents * 0.01)::DECIMAL(10, 2) AS price,
       (round(cents * (0.4 + 0.3 * ((bits[3] >> 7) / 2 ** 53)))::BIGINT * 0.01)::DECIMAL(10, 2) AS cost,
       (bits[4] % 200)::INTEGER AS stock,
       (bits[5] >> 7) / 2 ** 53 < 0.9 AS active,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_microseconds(1 + bits[6] % (600 * 86400000000))
           AS created_at
FROM drawn
JOIN (SELECT id, row_number() OVER (ORDER BY id) - 1 AS place FROM categories) c
  ON place = bits[1] % (SELECT nullif(count(*), 0) FROM categories)
