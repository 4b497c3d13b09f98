WITH checked (child_table, child_column, ids, parent_ids) AS (
    VALUES ('src_products', 'category_id', (SELECT list(category_id) FROM current_products), (SELECT list(category_id) FROM current_categories)),
           ('src_orders', 'customer_id', (SELECT list(customer_id) FROM current_orders), (SELECT list(customer_id) FROM current_customers)),
           ('src_order_items', 'order_id', (SELECT list(order_id) FROM current_items), (SELECT list(order_id) FROM current_orders)),
           ('src_order_items', 'product_id', (SELECT list(product_id) FROM current_items), (SELECT list(product_id) FROM current_products)),
           ('src_payments', 'order_id', (SELECT list(order_id) FROM current_payments), (SELECT list(order_id) FROM current_orders)),
           ('src_shipments', 'order_id', (SELECT list(order_id) FROM current_shipments), (SELECT list(order_id) FROM current_orders)),
           ('src_returns', 'order_id', (SELECT list(order_id) FROM current_returns), (SELECT list(order_id) FROM current_orders)),
           ('src_refunds', 'return_id', (SELECT list(return_id) FROM current_refunds), (SELECT list(return_id) FROM current_returns)),
           ('src_inventory_log', 'product_id', (SELECT list(product_id) FROM current_log), (SELECT list(product_id) FROM current_products))
),
children AS (SELECT child_table, child_column, unnest(ids) AS id, true AS is_row FROM checked),
parents AS (SELECT child_table, child_column, unnest(parent_ids) AS id, true AS is_found FROM checked)
SELECT child_table, child_column, count(is_row) AS child_rows, count(is_row) - count(id) AS null_rows,
       count(id) FILTER (is_found IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (is_found IS NULL) AS missing_parents
FROM (SELECT child_table, child_column FROM checked)
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (child_table, child_column, id)
GROUP BY child_table, child_column
