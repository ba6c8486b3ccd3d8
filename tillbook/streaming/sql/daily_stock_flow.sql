SELECT product_id, timezone('UTC', moved_at)::DATE AS day,
       count(*) FILTER (kind = 'in') AS movements_in,
       count(*) FILTER (kind = 'out') AS movements_out,
       sum(if(kind = 'in', quantity, 0))::BIGINT AS units_in,
       sum(if(kind = 'out', quantity, 0))::BIGINT AS units_out
FROM (SELECT DISTINCT * FROM movement_feed)
WHERE product_id IS NOT NULL AND kind IN ('in', 'out') AND quantity > 0
GROUP BY ALL
