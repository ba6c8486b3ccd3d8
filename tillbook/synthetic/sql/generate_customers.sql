SELECT id,
       'cliente' || id || '@example.com' AS email,
       'Cliente Demo ' || id AS name,
       ['Colombia', 'México', 'Argentina', 'Chile', 'Perú', 'España'][
           1 + ('0x' || md5('42:customers:country:' || id)[:15])::BIGINT % 6
       ] AS country,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_microseconds(
           1 + ('0x' || md5('42:customers:registered_at:' || id)[:15])::BIGINT % (730 * 86400000000)
       ) AS registered_at
FROM (SELECT row_number() OVER () AS id FROM customers)
