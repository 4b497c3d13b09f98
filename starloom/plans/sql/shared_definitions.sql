-- Names that every statement may use.
WITH
-- Customers with name and city in title case.
titled_customers AS (
    SELECT *,
           array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(name, ' ')), ' ')], ' ') AS clean_name,
           array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(lower(trim(city, ' ')), ' ')], ' ') AS clean_city
    FROM src_customers
),
-- Orders with their standard status.
labelled_orders AS (
    SELECT *,
           CASE WHEN upper(trim(status, ' ')) IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
                THEN upper(trim(status, ' ')) ELSE 'UNKNOWN' END AS clean_status
    FROM src_orders
),

-- Every loadable row with the instant at which the next one replaced it. A row that loses a tie
-- is replaced at once, so it is never current.
customer_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at, name NULLS FIRST, city NULLS FIRST) AS replaced_at
    FROM titled_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
),
product_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at, product_name NULLS FIRST, category_id NULLS FIRST) AS replaced_at
    FROM src_products WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
),
category_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY category_id ORDER BY updated_at, category_name NULLS FIRST) AS replaced_at
    FROM src_categories WHERE category_id IS NOT NULL AND updated_at IS NOT NULL
),
order_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, customer_id NULLS FIRST, order_date NULLS FIRST, status NULLS FIRST) AS replaced_at
    FROM labelled_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
),
item_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY order_item_id ORDER BY updated_at, order_id NULLS FIRST, product_id NULLS FIRST, qty NULLS FIRST, price NULLS FIRST) AS replaced_at
    FROM src_order_items WHERE order_item_id IS NOT NULL AND updated_at IS NOT NULL
),
payment_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY payment_id ORDER BY updated_at, order_id NULLS FIRST, amount NULLS FIRST, payment_method NULLS FIRST) AS replaced_at
    FROM src_payments WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL
),
shipment_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at, order_id NULLS FIRST, carrier NULLS FIRST, shipped_at NULLS FIRST) AS replaced_at
    FROM src_shipments WHERE shipment_id IS NOT NULL AND updated_at IS NOT NULL
),
return_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY return_id ORDER BY updated_at, order_id NULLS FIRST, reason NULLS FIRST) AS replaced_at
    FROM src_returns WHERE return_id IS NOT NULL AND updated_at IS NOT NULL
),
refund_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY refund_id ORDER BY updated_at, return_id NULLS FIRST, amount NULLS FIRST) AS replaced_at
    FROM src_refunds WHERE refund_id IS NOT NULL AND updated_at IS NOT NULL
),
log_versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY log_id ORDER BY updated_at, product_id NULLS FIRST, change_qty NULLS FIRST) AS replaced_at
    FROM src_inventory_log WHERE log_id IS NOT NULL AND updated_at IS NOT NULL
),

current_customers AS (FROM customer_versions WHERE replaced_at IS NULL),
current_products AS (FROM product_versions WHERE replaced_at IS NULL),
current_categories AS (FROM category_versions WHERE replaced_at IS NULL),
current_orders AS (FROM order_versions WHERE replaced_at IS NULL),
current_items AS (FROM item_versions WHERE replaced_at IS NULL),
current_payments AS (FROM payment_versions WHERE replaced_at IS NULL),
current_shipments AS (FROM shipment_versions WHERE replaced_at IS NULL),
current_returns AS (FROM return_versions WHERE replaced_at IS NULL),
current_refunds AS (FROM refund_versions WHERE replaced_at IS NULL),
current_log AS (FROM log_versions WHERE replaced_at IS NULL),

-- The rows that were current just before the default cutoff of the merge queries.
cutoff AS (SELECT TIMESTAMPTZ '2026-12-01 00:00:00+00' AS instant),
earlier_customers AS (FROM customer_versions SEMI JOIN cutoff ON updated_at < instant AND coalesce(replaced_at, instant) >= instant),
earlier_products AS (FROM product_versions SEMI JOIN cutoff ON updated_at < instant AND coalesce(replaced_at, instant) >= instant),
earlier_categories AS (FROM category_versions SEMI JOIN cutoff ON updated_at < instant AND coalesce(replaced_at, instant) >= instant),
earlier_orders AS (FROM order_versions SEMI JOIN cutoff ON updated_at < instant AND coalesce(replaced_at, instant) >= instant),
earlier_items AS (FROM item_versions SEMI JOIN cutoff ON updated_at < instant AND coalesce(replaced_at, instant) >= instant),

valid_orders AS (FROM current_orders WHERE customer_id IS NOT NULL),
valid_items AS (
    SELECT *, CAST(qty * CAST(price AS DECIMAL(20, 2)) AS DECIMAL(22, 2)) AS line_total
    FROM current_items WHERE qty > 0 AND price > 0
),
valid_payments AS (FROM current_payments WHERE amount > 0),
movements AS (FROM current_log WHERE product_id IS NOT NULL AND change_qty IS NOT NULL),
named_products AS (
    SELECT p.product_id, trim(p.product_name, ' ') AS product_name, p.category_id, p.updated_at,
           coalesce(trim(c.category_name, ' '), 'Uncategorized') AS category_name
    FROM current_products p LEFT JOIN current_categories c USING (category_id)
),
paid_orders AS (SELECT order_id, sum(amount) AS total_paid FROM valid_payments GROUP BY order_id),
refunded_orders AS (
    SELECT order_id, sum(amount) AS total_refunded
    FROM current_refunds JOIN current_returns USING (return_id) WHERE amount > 0 GROUP BY order_id
),
lines AS (
    SELECT order_id, order_item_id, customer_id, product_id, order_date, clean_status AS status,
           CAST(date_trunc('month', order_date) AS DATE) AS order_month, qty, price, line_total,
           coalesce(category_name, 'Uncategorized') AS category_name
    FROM valid_items JOIN valid_orders USING (order_id) LEFT JOIN named_products USING (product_id)
),
fact AS (
    SELECT order_id, order_item_id,
           sha256(CAST(c.customer_id AS VARCHAR)) AS customer_sk,
           sha256(CAST(p.product_id AS VARCHAR)) AS product_sk,
           CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_sk,
           status, qty, price, line_total, CAST(coalesce(total_paid, 0) AS DECIMAL(20, 2)) AS total_paid
    FROM lines l
    LEFT JOIN current_customers c ON c.customer_id = l.customer_id
    LEFT JOIN current_products p ON p.product_id = l.product_id
    LEFT JOIN paid_orders USING (order_id)
),
days_of_2026 AS (SELECT DATE '2026-01-01' + CAST(n AS INTEGER) AS full_date FROM range(365) t(n)),
customer_periods AS (
    SELECT customer_id, CAST(row_number() OVER timeline AS INTEGER) AS version_no,
           clean_name AS name, clean_city AS city, updated_at AS valid_from,
           lead(updated_at) OVER timeline AS valid_to, lead(updated_at) OVER timeline IS NULL AS is_current
    FROM (
        FROM customer_versions WHERE replaced_at IS DISTINCT FROM updated_at
        QUALIFY [clean_name, clean_city] IS DISTINCT FROM lag([clean_name, clean_city]) OVER (PARTITION BY customer_id ORDER BY updated_at)
    )
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY updated_at)
),

-- All source rows in one shape, and the tables' names.
source_rows (source_table, id, updated_at, content) AS (
    SELECT 'src_customers', customer_id, updated_at, to_json(t) FROM src_customers t UNION ALL
    SELECT 'src_products', product_id, updated_at, to_json(t) FROM src_products t UNION ALL
    SELECT 'src_categories', category_id, updated_at, to_json(t) FROM src_categories t UNION ALL
    SELECT 'src_orders', order_id, updated_at, to_json(t) FROM src_orders t UNION ALL
    SELECT 'src_order_items', order_item_id, updated_at, to_json(t) FROM src_order_items t UNION ALL
    SELECT 'src_payments', payment_id, updated_at, to_json(t) FROM src_payments t UNION ALL
    SELECT 'src_shipments', shipment_id, updated_at, to_json(t) FROM src_shipments t UNION ALL
    SELECT 'src_returns', return_id, updated_at, to_json(t) FROM src_returns t UNION ALL
    SELECT 'src_refunds', refund_id, updated_at, to_json(t) FROM src_refunds t UNION ALL
    SELECT 'src_inventory_log', log_id, updated_at, to_json(t) FROM src_inventory_log t
),
source_tables AS (
    SELECT unnest(['src_customers', 'src_products', 'src_categories', 'src_orders', 'src_order_items',
                   'src_payments', 'src_shipments', 'src_returns', 'src_refunds', 'src_inventory_log']) AS source_table
)
