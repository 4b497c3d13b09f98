WITH totals AS (
    SELECT order_id, CAST(coalesce(worth, 0) AS DECIMAL(32, 2)) AS order_total,
           CAST(coalesce(total_paid, 0) AS DECIMAL(20, 2)) AS total_paid
    FROM valid_orders
    LEFT JOIN (SELECT order_id, sum(line_total) AS worth FROM valid_items GROUP BY ALL) USING (order_id)
    LEFT JOIN paid_orders USING (order_id)
)
SELECT *, CAST(order_total - total_paid AS DECIMAL(32, 2)) AS balance,
       CASE WHEN order_total = 0 AND total_paid = 0 THEN 'empty' WHEN balance = 0 THEN 'settled'
            WHEN total_paid = 0 THEN 'unpaid' WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS payment_state
FROM totals
