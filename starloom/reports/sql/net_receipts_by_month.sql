SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS order_count,
       CAST(coalesce(sum(total_paid), 0) AS DECIMAL(32, 2)) AS paid,
       CAST(coalesce(sum(total_refunded), 0) AS DECIMAL(32, 2)) AS refunded,
       CAST(paid - refunded AS DECIMAL(32, 2)) AS net_receipts,
       count(*) FILTER (total_refunded > coalesce(total_paid, 0)) AS over_refunded_orders
FROM valid_orders LEFT JOIN paid_orders USING (order_id) LEFT JOIN refunded_orders USING (order_id)
GROUP BY order_month
