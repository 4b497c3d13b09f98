SELECT order_id, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_paid, count(*) AS payment_count
FROM valid_payments
GROUP BY order_id
