-- Every table in two states: before the run, up to each watermark, and after it.
WITH horizons AS (
    SELECT source_table, state,
           CASE WHEN state = 'after' AND is_active THEN TIMESTAMPTZ 'infinity' ELSE last_loaded_ts END AS horizon
    FROM load_control, (VALUES ('before'), ('after')) states(state)
),
c AS (FROM customer_versions JOIN horizons ON source_table = 'src_customers' AND updated_at <= horizon AND (replaced_at > horizon) IS NOT FALSE),
g AS (FROM category_versions JOIN horizons ON source_table = 'src_categories' AND updated_at <= horizon AND (replaced_at > horizon) IS NOT FALSE),
raw_p AS (FROM product_versions JOIN horizons ON source_table = 'src_products' AND updated_at <= horizon AND (replaced_at > horizon) IS NOT FALSE),
o AS (FROM order_versions JOIN horizons ON source_table = 'src_orders' AND updated_at <= horizon AND (replaced_at > horizon) IS NOT FALSE WHERE customer_id IS NOT NULL),
i AS (
    SELECT *, qty * CAST(price AS DECIMAL(20, 2)) AS line_total
    FROM item_versions JOIN horizons ON source_table = 'src_order_items' AND updated_at <= horizon AND (replaced_at > horizon) IS NOT FALSE
    WHERE qty > 0 AND price > 0
),
m AS (FROM payment_versions JOIN horizons ON source_table = 'src_payments' AND updated_at <= horizon AND (replaced_at > horizon) IS NOT FALSE WHERE amount > 0),
p AS (
    SELECT state, product_id, raw_p.updated_at,
           json_array(trim(product_name, ' '), category_id, coalesce(trim(category_name, ' '), 'Uncategorized')) AS named
    FROM raw_p LEFT JOIN g USING (state, category_id)
),
stored (table_name, state, id, content, amount) AS (
    SELECT 'silver_customers', state, customer_id, json_array(clean_name, clean_city, updated_at), CAST(NULL AS DECIMAL(32, 2)) FROM c
    UNION ALL SELECT 'dim_customer', state, customer_id, json_array(clean_name, clean_city), NULL FROM c
    UNION ALL SELECT 'silver_products', state, product_id, json_array(named, updated_at), NULL FROM p
    UNION ALL SELECT 'dim_product', state, product_id, named, NULL FROM p
    UNION ALL SELECT 'silver_orders', state, order_id, json_array(customer_id, order_date, clean_status, updated_at), NULL FROM o
    UNION ALL SELECT 'silver_order_items', state, order_item_id, json_array(order_id, product_id, qty, price, updated_at), line_total FROM i
    UNION ALL SELECT 'silver_payments', state, payment_id, json_array(order_id, amount, upper(trim(payment_method, ' ')), updated_at), amount FROM m
    UNION ALL SELECT 'dim_date', unnest(['before', 'after']), dayofyear(full_date), json_array(), NULL FROM days_of_2026
    UNION ALL
    SELECT 'fact_orders', i.state, order_item_id,
           json_array(i.order_id, c.customer_id, p.product_id, order_date, clean_status, qty, price, paid), line_total
    FROM i JOIN o USING (state, order_id)
    LEFT JOIN (SELECT state, order_id, sum(amount) AS paid FROM m GROUP BY ALL) USING (state, order_id)
    LEFT JOIN c ON c.state = i.state AND c.customer_id = o.customer_id
    LEFT JOIN p ON p.state = i.state AND p.product_id = i.product_id
),
paired AS (
    SELECT table_name, any_value(content) FILTER (state = 'before') AS old,
           any_value(content) FILTER (state = 'after') AS new, any_value(amount) FILTER (state = 'after') AS amount
    FROM stored GROUP BY table_name, id
),
names (table_name, no_amount) AS (
    VALUES ('silver_customers', NULL), ('silver_products', NULL), ('silver_orders', NULL), ('silver_order_items', 0),
           ('silver_payments', 0), ('dim_customer', NULL), ('dim_product', NULL), ('dim_date', NULL), ('fact_orders', 0)
)
SELECT table_name, count(new) FILTER (old IS NULL) AS rows_inserted,
       count(*) FILTER (CAST(old AS VARCHAR) <> CAST(new AS VARCHAR)) AS rows_updated,
       count(old) FILTER (new IS NULL) AS rows_deleted, count(new) AS row_count,
       CAST(coalesce(sum(amount), no_amount) AS DECIMAL(32, 2)) AS amount_total, 0 AS rows_differing
FROM names LEFT JOIN paired USING (table_name)
GROUP BY table_name, no_amount
