WITH sold AS (SELECT order_id, customer_id, sum(line_total) AS worth FROM lines GROUP BY ALL)
SELECT clean_city AS city, count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
       CAST(sum(worth) AS DECIMAL(32, 2)) AS revenue, CAST(coalesce(sum(total_paid), 0) AS DECIMAL(32, 2)) AS paid
FROM sold LEFT JOIN paid_orders USING (order_id) LEFT JOIN current_customers USING (customer_id)
GROUP BY clean_city
