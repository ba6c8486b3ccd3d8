WITH totals AS (
    SELECT coalesce(sum(quantity * unit_price), 0) AS total, count(l.id) AS lines,
           sum(quantity) AS units
    FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.id
    GROUP BY o.id
),
figures (item, row_count, control_sum) AS (
    SELECT 'orders', count(*), coalesce(sum(total), 0) FROM totals
    UNION ALL SELECT 'payments', count(*), coalesce(sum(total), 0) FROM totals WHERE total > 0
    UNION ALL
    SELECT 'movements_out', coalesce(sum(lines), 0), coalesce(sum(units), 0)::BIGINT FROM totals
    UNION ALL SELECT 'movements_in', 3 * count(*), NULL FROM products
)
SELECT item, row_count::BIGINT AS row_count, control_sum::DECIMAL(18, 2) AS control_sum FROM figures
