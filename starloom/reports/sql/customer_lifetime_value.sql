WITH received AS (
    SELECT customer_id, sum(total_paid) AS amount
    FROM (SELECT DISTINCT customer_id, order_id FROM lines) JOIN paid_orders USING (order_id)
    GROUP BY customer_id
)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(32, 2)) AS revenue, CAST(coalesce(amount, 0) AS DECIMAL(32, 2)) AS paid
FROM current_customers LEFT JOIN lines USING (customer_id) LEFT JOIN received USING (customer_id)
GROUP BY customer_id, amount
