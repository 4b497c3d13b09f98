SELECT *, CAST(qty * CAST(price AS DECIMAL(20, 2)) AS DECIMAL(22, 2)) AS line_total
FROM src_order_items
WHERE qty > 0 AND price > 0
