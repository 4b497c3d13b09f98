SELECT 'fact_orders' AS table_name, count(*) AS row_count,
       count(*) FILTER (customer_sk IS NULL OR product_sk IS NULL) AS unmatched_rows,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(32, 2)) AS revenue,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(32, 2)) FROM valid_payments SEMI JOIN lines USING (order_id)) AS paid
FROM fact
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL, NULL FROM current_customers
UNION ALL SELECT 'dim_product', count(*), NULL, NULL, NULL FROM current_products
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL FROM days_of_2026
