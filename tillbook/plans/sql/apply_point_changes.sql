WITH before AS (
    SELECT (SELECT stock FROM products WHERE id = 1) AS old_stock,
           (SELECT status FROM sales_orders WHERE id = 1) AS old_status,
           coalesce((SELECT stock <= 2147483637 FROM products WHERE id = 1), false) AS takes_ten,
           coalesce((SELECT total >= 0 FROM sales_orders WHERE id = 1), false) AS keeps_total
),
statements AS (
    SELECT *, coalesce(statement_no >= 2 AND old_status <> 'shipped', false)::INTEGER AS changes
    FROM before, (VALUES (1), (2), (3)) numbers (statement_no)
)
SELECT statement_no,
       [takes_ten, old_status IS NOT NULL, keeps_total][statement_no] AS applied,
       old_stock + if(takes_ten, 10, 0) AS stock,
       if(changes = 1, 'shipped', old_status) AS status,
       (SELECT coalesce(sum(stock), 0) FROM products)::BIGINT + if(takes_ten, 10, 0) AS total_stock,
       (SELECT count(*) FROM sales_orders WHERE status = 'shipped') + changes AS shipped_orders,
       (SELECT count(*) FROM stock_movements) + takes_ten::INTEGER AS ledger_rows,
       (SELECT count(*) FROM order_audit) + changes AS audit_rows
FROM statements
