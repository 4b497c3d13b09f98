WITH sold AS (SELECT product_id, CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue FROM lines GROUP BY ALL)
SELECT category_name,
       CAST(row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_no,
       product_id, product_name, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY category_name) AS DOUBLE) AS revenue_share
FROM sold JOIN named_products USING (product_id)
QUALIFY rank_no <= 10
