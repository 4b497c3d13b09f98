WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.support AS orders_a, b.support AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.support * b.support) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
