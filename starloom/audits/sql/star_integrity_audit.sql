WITH checked AS (
    SELECT order_month, lines.line_total, customer_sk IS NULL AS lacks_customer, product_sk IS NULL AS lacks_product,
           year(order_date) IS DISTINCT FROM 2026 AS lacks_date
    FROM lines JOIN fact USING (order_item_id)
)
SELECT order_month, count(*) AS line_count, count(*) FILTER (lacks_customer) AS no_customer,
       count(*) FILTER (lacks_product) AS no_product, count(*) FILTER (lacks_date) AS no_date,
       CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue,
       CAST(coalesce(sum(line_total) FILTER (lacks_customer OR lacks_product OR lacks_date), 0) AS DECIMAL(32, 2)) AS revenue_at_risk
FROM checked
GROUP BY order_month
