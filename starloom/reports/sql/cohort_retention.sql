WITH dated AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month FROM lines WHERE order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM dated GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, active_customers / size AS retention,
       CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, size
