SELECT category_name, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue, CAST(sum(qty) AS BIGINT) AS units,
       count(DISTINCT order_id) AS order_count
FROM lines
WHERE year(order_date) = 2026
GROUP BY ALL
