SELECT order_item_id, order_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_sk,
       status, qty, line_total, c.customer_id, clean_name AS name, clean_city AS city,
       p.product_id, product_name, p.category_name, full_date, year(full_date) AS year,
       month(full_date) AS month, day(full_date) AS day, dayname(full_date) AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend
FROM (SELECT *, CASE WHEN year(order_date) IN (2026, 2027) THEN order_date END AS full_date FROM lines) l
LEFT JOIN current_customers c ON c.customer_id = l.customer_id
LEFT JOIN named_products p ON p.product_id = l.product_id
