WITH dated AS (SELECT *, CAST(order_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS next_day FROM lines)
SELECT order_item_id, order_date, l.customer_id, l.product_id,
       c.customer_id IS NOT NULL AS customer_known, p.product_id IS NOT NULL AS product_known,
       c.clean_city AS city, p.category_id, line_total
FROM dated l
LEFT JOIN customer_versions c
  ON c.customer_id = l.customer_id AND c.updated_at < next_day AND coalesce(c.replaced_at, 'infinity') >= next_day
LEFT JOIN product_versions p
  ON p.product_id = l.product_id AND p.updated_at < next_day AND coalesce(p.replaced_at, 'infinity') >= next_day
