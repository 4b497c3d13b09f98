WITH methods AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, upper(trim(payment_method, ' ')) AS payment_method,
           count(*) AS payment_count, count(DISTINCT order_id) AS order_count, CAST(sum(amount) AS DECIMAL(32, 2)) AS paid
    FROM valid_payments JOIN valid_orders USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(paid AS DOUBLE) / CAST(sum(paid) OVER (PARTITION BY order_month) AS DOUBLE) AS paid_share FROM methods
