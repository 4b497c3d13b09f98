SELECT product_id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS stock_date,
       CAST(coalesce(sum(change_qty) FILTER (change_qty > 0), 0) AS BIGINT) AS units_in,
       CAST(-coalesce(sum(change_qty) FILTER (change_qty < 0), 0) AS BIGINT) AS units_out,
       CAST(sum(sum(change_qty)) OVER (PARTITION BY product_id ORDER BY stock_date) AS BIGINT) AS closing_stock
FROM movements
GROUP BY product_id, stock_date
