WITH RECURSIVE reached AS (
    SELECT id, 1 AS level FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, level + 1 FROM reached JOIN categories child ON child.parent_id = reached.id
),
ranked AS (
    SELECT sum(quantity * unit_price) AS revenue
    FROM order_lines JOIN products p ON p.id = product_id JOIN categories c ON c.id = category_id
    GROUP BY product_id
),
months AS (
    SELECT sum(quantity * unit_price) AS revenue
    FROM order_lines JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'
    GROUP BY date_trunc('month', timezone('UTC', ordered_at))
),
big_spenders AS (
    SELECT sum(total) AS spend
    FROM sales_orders JOIN customers c ON c.id = customer_id
    GROUP BY customer_id, country
    WINDOW same AS (PARTITION BY country)
    QUALIFY spend * count(*) OVER same > sum(spend) OVER same
),
figures (report, row_count, control_sum) AS (
    SELECT 'category_tree', count(*), sum(level)::BIGINT FROM reached
    UNION ALL SELECT 'product_ranking', count(*), sum(revenue) FROM ranked
    UNION ALL SELECT 'monthly_revenue', count(*), sum(revenue) FROM months
    UNION ALL SELECT 'customers_above_country_avg', count(*), sum(spend) FROM big_spenders
)
SELECT report, row_count, coalesce(control_sum, 0)::DECIMAL(18, 2) AS control_sum FROM figures
