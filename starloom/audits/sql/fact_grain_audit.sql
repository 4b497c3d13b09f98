SELECT order_id, product_id, count(*) AS line_count, count(DISTINCT price) AS distinct_prices,
       CAST(sum(qty) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue,
       min(order_item_id) AS first_item_id
FROM lines
WHERE product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1
