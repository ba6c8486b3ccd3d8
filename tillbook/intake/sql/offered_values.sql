-- One row per well-formed intake row and column of its target, with the value's problem, if any.
WITH declared (target, column_name, type, presence, low, high, parent) AS (
    VALUES ('categories', 'name', 'text', 'required', NULL, 100, NULL),
           ('categories', 'parent_id', 'bigint', 'optional', NULL, NULL, 'categories'),
           ('categories', 'created_at', 'time', 'defaulted', NULL, NULL, NULL),
           ('products', 'sku', 'text', 'required', NULL, 50, NULL),
           ('products', 'name', 'text', 'required', NULL, 200, NULL),
           ('products', 'category_id', 'bigint', 'required', NULL, NULL, 'categories'),
           ('products', 'price', 'money', 'required', 0, NULL, NULL),
           ('products', 'cost', 'money', 'required', 0, NULL, NULL),
           ('products', 'stock', 'int', 'defaulted', 0, NULL, NULL),
           ('products', 'active', 'boolean', 'defaulted', NULL, NULL, NULL),
           ('products', 'created_at', 'time', 'defaulted', NULL, NULL, NULL),
           ('customers', 'email', 'text', 'required', NULL, 150, NULL),
           ('customers', 'name', 'text', 'required', NULL, 150, NULL),
           ('customers', 'country', 'text', 'optional', NULL, 60, NULL),
           ('customers', 'registered_at', 'time', 'defaulted', NULL, NULL, NULL),
           ('sales_orders', 'customer_id', 'bigint', 'required', NULL, NULL, 'customers'),
           ('sales_orders', 'status', 'order status', 'defaulted', NULL, NULL, NULL),
           ('sales_orders', 'total', 'money', 'defaulted', 0, NULL, NULL),
           ('sales_orders', 'ordered_at', 'time', 'defaulted', NULL, NULL, NULL),
           ('order_lines', 'order_id', 'bigint', 'required', NULL, NULL, 'sales_orders'),
           ('order_lines', 'product_id', 'bigint', 'required', NULL, NULL, 'products'),
           ('order_lines', 'quantity', 'int', 'required', 1, NULL, NULL),
           ('order_lines', 'unit_price', 'money', 'required', 0, NULL, NULL),
           ('payments', 'order_id', 'bigint', 'required', NULL, NULL, 'sales_orders'),
           ('payments', 'amount', 'money', 'required', 0, NULL, NULL),
           ('payments', 'method', 'method', 'required', NULL, NULL, NULL),
           ('payments', 'status', 'payment status', 'defaulted', NULL, NULL, NULL),
           ('payments', 'paid_at', 'time', 'defaulted', NULL, NULL, NULL),
           ('reviews', 'product_id', 'bigint', 'required', NULL, NULL, 'products'),
           ('reviews', 'customer_id', 'bigint', 'required', NULL, NULL, 'customers'),
           ('reviews', 'rating', 'smallint', 'required', 1, 5, NULL),
           ('reviews', 'comment', 'text', 'optional', NULL, NULL, NULL),
           ('reviews', 'reviewed_at', 'time', 'defaulted', NULL, NULL, NULL)
),
domains (type, members) AS (
    VALUES ('order status', ['pending', 'paid', 'shipped', 'delivered', 'cancelled']),
           ('payment status', ['pending', 'succeeded', 'failed', 'refunded']),
           ('method', ['credit_card', 'debit_card', 'bank_transfer', 'cash'])
),
ids (parent, id) AS (
    SELECT 'categories', id FROM categories
    UNION ALL SELECT 'customers', id FROM customers
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'sales_orders', id FROM sales_orders
),
offers AS (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS parsed FROM intake_rows),
cells AS (
    SELECT seq, received_at, declared.*,
           NOT list_contains(json_keys(parsed), column_name) AS omitted,
           json_extract_string(parsed, column_name) AS text,
           if(regexp_full_match(text, '-?\d+'), text, NULL) AS digits,
           CASE
               WHEN type = 'bigint' THEN try_cast(digits AS BIGINT)
               WHEN type = 'int' THEN try_cast(digits AS INTEGER)
               WHEN type = 'smallint' THEN try_cast(digits AS SMALLINT)
               WHEN type = 'money' AND regexp_full_match(text, '-?\d+(\.\d+)?')
                   THEN try_cast(text AS DECIMAL(10, 2))
           END AS number,
           CASE
               WHEN text NOT LIKE '0000%' AND text NOT LIKE '%T24%'
                   AND regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(text AS TIMESTAMPTZ)
           END AS instant
    FROM offers JOIN declared USING (target)
    WHERE json_type(parsed) = 'OBJECT'
)
SELECT seq, received_at, target, column_name, omitted, text, number, instant,
       CASE
           WHEN omitted THEN if(presence = 'required', 'omitted', NULL)
           WHEN text IS NULL THEN if(presence = 'optional', NULL, 'null')
           WHEN members IS NOT NULL THEN if(list_contains(members, text), NULL, 'domain')
           WHEN type = 'text' THEN if(length(text) > high, 'too_long', NULL)
           WHEN type = 'time' THEN if(instant IS NULL, 'unreadable', NULL)
           WHEN type = 'boolean' THEN if(text IN ('true', 'false'), NULL, 'unreadable')
           WHEN number IS NULL THEN 'unreadable'
           WHEN number < low OR number > high THEN 'range'
           WHEN cells.parent IS NOT NULL AND ids.id IS NULL THEN 'reference'
       END AS problem
FROM cells
LEFT JOIN domains USING (type)
LEFT JOIN ids ON ids.parent = cells.parent AND ids.id = number
