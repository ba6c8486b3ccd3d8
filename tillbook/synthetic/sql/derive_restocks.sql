WITH drawn AS (
    SELECT id, restock_no, [
        ('0x' || md5(concat_ws(':', 42, 'restocks', drawn_name, id, restock_no))[:15])::BIGINT
        FOR drawn_name IN ['quantity', 'moved_at']
    ] AS bits
    FROM products, (VALUES (1), (2), (3)) numbers (restock_no)
)
SELECT id AS product_id,
       restock_no,
       'in' AS kind,
       (20 + bits[1] % 100)::INTEGER AS quantity,
       'Reabastecimiento de proveedor' AS reason,
       NULL::BIGINT AS order_id,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_microseconds(1 + bits[2] % (400 * 86400000000))
           AS moved_at
FROM drawn
