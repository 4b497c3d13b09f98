SELECT table_name, row_count, flagged_rows, CAST(coalesce(amount_total, 0) AS DECIMAL(32, 2)) AS amount_total
FROM (
    SELECT 'silver_customers' AS table_name, count(*) AS row_count, count(*) FILTER (city IS NULL) AS flagged_rows, 0 AS amount_total
    FROM current_customers
    UNION ALL
    SELECT 'silver_products', count(*), count(*) FILTER (category_name IS NULL), 0
    FROM current_products LEFT JOIN current_categories USING (category_id)
    UNION ALL SELECT 'silver_orders', count(*), count(*) FILTER (clean_status = 'UNKNOWN'), 0 FROM valid_orders
    UNION ALL SELECT 'silver_order_items', count(*), 0, sum(line_total) FROM valid_items
    UNION ALL SELECT 'silver_payments', count(*), 0, sum(amount) FROM valid_payments
)
