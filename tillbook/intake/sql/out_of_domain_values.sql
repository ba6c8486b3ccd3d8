SELECT 'intake_rows' AS feed, seq, column_name, text AS bad_value
FROM (${intake.offered_values})
WHERE problem = 'domain'
UNION
SELECT 'order_updates', seq, 'status', status FROM order_updates
WHERE status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
UNION
SELECT 'movement_feed', seq, 'kind', kind FROM movement_feed WHERE kind NOT IN ('in', 'out')
