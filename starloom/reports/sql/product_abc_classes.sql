WITH sold AS (
    SELECT product_id, CAST(sum(line_total) AS DECIMAL(32, 2)) AS revenue FROM lines WHERE product_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM sold WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, rank_no, CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A' WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
