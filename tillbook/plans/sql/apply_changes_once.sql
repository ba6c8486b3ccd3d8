WITH RECURSIVE updates AS (
    SELECT DISTINCT u.*,
           CASE
               WHEN u.status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
                   THEN 'domain'
               WHEN o.id IS NULL OR u.total < 0 THEN 'invalid'
               ELSE 'applied'
           END AS outcome
    FROM order_updates u LEFT JOIN sales_orders o ON o.id = order_id
),
merged AS (
    SELECT id AS order_id, status AS stored, coalesce(requested, status) AS merged_status
    FROM sales_orders
    LEFT JOIN (
        SELECT order_id AS id, arg_max(status, seq) AS requested
        FROM updates
        WHERE outcome = 'applied' AND status IS NOT NULL
        GROUP BY order_id
    ) USING (id)
),
movements AS (
    SELECT DISTINCT m.*, stock,
           CASE
               WHEN kind NOT IN ('in', 'out') THEN 'domain'
               WHEN p.id IS NULL OR kind IS NULL OR coalesce(quantity, 0) < 1 THEN 'invalid'
           END AS fault
    FROM movement_feed m LEFT JOIN products p ON p.id = product_id
),
overflowing AS (
    SELECT product_id
    FROM movements
    WHERE fault IS NULL AND kind = 'in'
    GROUP BY product_id
    HAVING max(stock) + sum(quantity) > 2147483647
),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stage, seq) AS step
    FROM (
        SELECT seq, product_id, if(kind = 'in', 1, -1) * quantity::BIGINT AS change,
               if(kind = 'in' AND NOT EXISTS (FROM overflowing), 1, 4) AS stage
        FROM movements
        WHERE fault IS NULL
    )
),
decided (product_id, step, seq, stage, accepted, balance) AS (
    SELECT id, 0::BIGINT, NULL::BIGINT, 0, false, stock::BIGINT FROM products
    UNION ALL
    SELECT t.product_id, t.step, t.seq, t.stage,
           if(change > 0, balance + change <= 2147483647, balance + change >= 0) AS fits,
           balance + if(fits, change, 0)
    FROM decided d JOIN turns t ON t.product_id = d.product_id AND t.step = d.step + 1
),
closing AS (
    SELECT product_id, arg_max(balance, step) AS final_stock, count(*) FILTER (accepted) AS booked
    FROM decided
    GROUP BY product_id
)
SELECT 'order_updates' AS feed, seq, 2 AS decided_in, outcome,
       if(merged_status = 'shipped', 'delivered', merged_status) AS final_status,
       NULL::INTEGER AS final_stock,
       (merged_status <> stored)::BIGINT + (merged_status = 'shipped')::BIGINT AS rows_logged
FROM updates LEFT JOIN merged USING (order_id)
UNION ALL
SELECT 'movement_feed', seq, coalesce(stage, 4), coalesce(fault, if(accepted, 'applied', 'stock')),
       NULL, final_stock::INTEGER, booked
FROM movements LEFT JOIN closing USING (product_id) LEFT JOIN decided USING (seq)
