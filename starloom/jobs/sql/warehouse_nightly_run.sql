SELECT target_table AS table_name,
       count(DISTINCT id) FILTER (updated_at <= last_loaded_ts OR is_active AND updated_at IS NOT NULL) AS row_count,
       count(*) FILTER (is_active AND updated_at > last_loaded_ts) AS rows_loaded,
       CAST(NULL AS DECIMAL(32, 2)) AS revenue
FROM load_control LEFT JOIN source_rows USING (source_table)
GROUP BY target_table
UNION ALL SELECT unnest(['silver_customers', 'dim_customer']), count(*), NULL, NULL FROM current_customers
UNION ALL SELECT unnest(['silver_products', 'dim_product']), count(*), NULL, NULL FROM current_products
UNION ALL SELECT 'silver_orders', count(*), NULL, NULL FROM valid_orders
UNION ALL SELECT 'silver_order_items', count(*), NULL, CAST(coalesce(sum(line_total), 0) AS DECIMAL(32, 2)) FROM valid_items
UNION ALL SELECT 'silver_payments', count(*), NULL, NULL FROM valid_payments
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM days_of_2026
UNION ALL SELECT 'fact_orders', count(*), NULL, CAST(coalesce(sum(line_total), 0) AS DECIMAL(32, 2)) FROM lines
