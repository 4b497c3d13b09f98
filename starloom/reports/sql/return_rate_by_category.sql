SELECT category_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM current_returns)) AS returned_orders,
       returned_orders / order_count AS return_rate
FROM lines
GROUP BY category_name
