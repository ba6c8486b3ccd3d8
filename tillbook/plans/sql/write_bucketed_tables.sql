WITH cells (table_name, value) AS (
    SELECT 'sales_orders', id FROM sales_orders
    UNION ALL SELECT 'order_lines', order_id FROM order_lines
    UNION ALL SELECT 'payments', order_id FROM payments
    UNION ALL SELECT 'order_audit', order_id FROM order_audit
),
order_keys (table_name, column_name) AS (
    VALUES ('sales_orders', 'id'), ('order_lines', 'order_id'), ('payments', 'order_id'),
           ('order_audit', 'order_id')
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_keys,
       count(value) AS distinct_keys,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS largest_group
FROM order_keys LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name)
GROUP BY table_name, column_name
