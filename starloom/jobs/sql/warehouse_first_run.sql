-- The fact of the rows that a first load pulls: those written after the initial watermark.
WITH watermark AS (SELECT TIMESTAMPTZ '1900-01-01 00:00:00+00'),
paid AS (
    SELECT order_id, sum(amount) AS total_paid
    FROM valid_payments WHERE updated_at > (FROM watermark) GROUP BY order_id
)
SELECT order_id, order_item_id,
       sha256(CAST(c.customer_id AS VARCHAR)) AS customer_sk,
       sha256(CAST(p.product_id AS VARCHAR)) AS product_sk,
       CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_sk,
       clean_status AS status, qty, price, line_total,
       CAST(coalesce(total_paid, 0) AS DECIMAL(20, 2)) AS total_paid
FROM (FROM valid_items WHERE updated_at > (FROM watermark)) i
JOIN (FROM valid_orders WHERE updated_at > (FROM watermark)) o USING (order_id)
LEFT JOIN (FROM current_customers WHERE updated_at > (FROM watermark)) c ON c.customer_id = o.customer_id
LEFT JOIN (FROM current_products WHERE updated_at > (FROM watermark)) p ON p.product_id = i.product_id
LEFT JOIN paid USING (order_id)
