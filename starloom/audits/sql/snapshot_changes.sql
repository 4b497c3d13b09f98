WITH compared AS (
    SELECT order_item_id, CASE WHEN o.updated_at IS NULL THEN 'insert' ELSE 'update' END AS change_type,
           CASE WHEN change_type = 'update' THEN concat_ws(',',
               CASE WHEN o.order_id IS DISTINCT FROM n.order_id THEN 'order_id' END,
               CASE WHEN o.product_id IS DISTINCT FROM n.product_id THEN 'product_id' END,
               CASE WHEN o.qty IS DISTINCT FROM n.qty THEN 'qty' END,
               CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END) END AS changed_columns,
           o.qty AS old_qty, n.qty AS new_qty, o.price AS old_price, n.price AS new_price, n.updated_at
    FROM current_items n LEFT JOIN earlier_items o USING (order_item_id)
)
SELECT * FROM compared WHERE change_type = 'insert' OR changed_columns <> ''
