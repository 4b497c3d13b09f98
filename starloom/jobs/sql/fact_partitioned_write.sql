SELECT order_date_sk, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue
FROM fact
GROUP BY order_date_sk
