WITH levels AS (
    SELECT product_id, updated_at, sum(sum(change_qty)) OVER timeline AS stock,
           lead(updated_at) OVER timeline AS next_at, row_number() OVER timeline AS step
    FROM movements GROUP BY product_id, updated_at
    WINDOW timeline AS (PARTITION BY product_id ORDER BY updated_at)
),
shortages AS (
    SELECT *, step - row_number() OVER (PARTITION BY product_id ORDER BY updated_at) AS run FROM levels WHERE stock <= 0
)
SELECT product_id, min(updated_at) AS out_from, last(next_at ORDER BY updated_at) AS out_until,
       CAST(min(stock) AS BIGINT) AS lowest_stock
FROM shortages
GROUP BY product_id, run
