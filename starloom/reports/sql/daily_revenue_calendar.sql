SELECT full_date, isodow(full_date) >= 6 AS is_weekend, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(32, 2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY full_date ROWS 6 PRECEDING) AS DECIMAL(32, 2)) AS revenue_7d,
       CAST(sum(revenue) OVER (ORDER BY full_date) AS DECIMAL(32, 2)) AS revenue_ytd
FROM days_of_2026 LEFT JOIN lines ON order_date = full_date
GROUP BY full_date
