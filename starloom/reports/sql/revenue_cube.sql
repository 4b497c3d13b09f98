SELECT category_name, status, is_weekend, CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count
FROM (SELECT *, isodow(order_date) >= 6 AS is_weekend FROM lines WHERE year(order_date) = 2026)
GROUP BY CUBE (category_name, status, is_weekend)
HAVING count(*) > 0
