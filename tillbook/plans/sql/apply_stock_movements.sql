WITH valid AS (
    SELECT DISTINCT seq, product_id, if(kind = 'in', 1, -1) * quantity::BIGINT AS change
    FROM movement_feed
    WHERE kind IN ('in', 'out') AND quantity > 0
),
running AS (SELECT *, sum(change) OVER (PARTITION BY product_id ORDER BY seq) AS net FROM valid),
effects AS (
    SELECT id AS product_id,
           stock AS opening_stock,
           coalesce(sum(change), 0)::BIGINT AS net_change,
           least(stock, stock + min(net))::BIGINT AS lowest_balance,
           min(seq) FILTER (stock + net < 0) AS first_overdraw_seq
    FROM products LEFT JOIN running ON running.product_id = id
    GROUP BY id, stock
)
SELECT *,
       count(first_overdraw_seq) OVER () = 0 AS applied,
       opening_stock + if(applied, net_change, 0) AS stock_after
FROM effects
