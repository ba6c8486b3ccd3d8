WITH slots AS (
    SELECT id AS order_id, unnest(
        generate_series(1, 1 + ('0x' || md5('42:order_lines:count:' || id)[:15])::BIGINT % 5)
    )::INTEGER AS line_no
    FROM sales_orders
),
drawn AS (
    SELECT *, [
        ('0x' || md5(concat_ws(':', 42, 'order_lines', name, order_id, line_no))[:15])::BIGINT
        FOR name IN ['product_id', 'quantity']
    ] AS bits
    FROM slots
)
SELECT order_id, line_no, id AS product_id, (1 + bits[2] % 4)::INTEGER AS quantity,
       price AS unit_price
FROM drawn
JOIN (SELECT id, price, row_number() OVER (ORDER BY id) - 1 AS place FROM products)
  ON place = bits[1] % (SELECT nullif(count(*), 0) FROM products)
