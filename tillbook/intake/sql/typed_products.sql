SELECT seq,
       max(text) FILTER (column_name = 'sku') AS sku,
       max(text) FILTER (column_name = 'name') AS name,
       max(number) FILTER (column_name = 'category_id')::BIGINT AS category_id,
       max(number) FILTER (column_name = 'price')::DECIMAL(10, 2) AS price,
       max(number) FILTER (column_name = 'cost')::DECIMAL(10, 2) AS cost,
       max(if(omitted, 0, number)) FILTER (column_name = 'stock')::INTEGER AS stock,
       max(omitted OR text = 'true') FILTER (column_name = 'active' AND problem IS NULL) AS active,
       max(if(omitted, received_at, instant)) FILTER (column_name = 'created_at') AS created_at,
       count(*) FILTER (omitted AND problem IS NULL)::INTEGER AS defaults_used
FROM (${intake.offered_values})
WHERE target = 'products'
GROUP BY seq
