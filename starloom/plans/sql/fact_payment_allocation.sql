WITH claims AS (
    SELECT order_item_id, order_id, line_total, CAST(total_paid * 100 AS HUGEINT) AS paid,
           paid * CAST(line_total * 100 AS HUGEINT) AS claim,
           CAST(sum(line_total) OVER (PARTITION BY order_id) * 100 AS HUGEINT) AS worth
    FROM fact
),
shares AS (
    SELECT *, claim // worth AS cents, paid - sum(claim // worth) OVER (PARTITION BY order_id) AS cents_left,
           row_number() OVER (PARTITION BY order_id ORDER BY claim % worth DESC, order_item_id) AS place
    FROM claims
)
SELECT order_item_id, order_id, line_total,
       CAST(CAST(cents + CAST(place <= cents_left AS INTEGER) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS paid_share
FROM shares
