SELECT *
FROM (
    SELECT 'src_orders' AS source_table, order_id AS row_id,
           CASE WHEN customer_id IS NULL THEN 'null_customer' END AS reason, updated_at
    FROM current_orders
    UNION ALL
    SELECT 'src_order_items', order_item_id,
           CASE WHEN qty IS NULL THEN 'null_qty' WHEN qty <= 0 THEN 'non_positive_qty'
                WHEN price IS NULL THEN 'null_price' WHEN price <= 0 THEN 'non_positive_price' END, updated_at
    FROM current_items
    UNION ALL
    SELECT 'src_payments', payment_id,
           CASE WHEN amount IS NULL THEN 'null_amount' WHEN amount <= 0 THEN 'non_positive_amount' END, updated_at
    FROM current_payments
)
WHERE reason IS NOT NULL
