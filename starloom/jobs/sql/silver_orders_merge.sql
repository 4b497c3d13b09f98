WITH earlier AS (FROM earlier_orders WHERE customer_id IS NOT NULL)
SELECT order_id, n.customer_id, n.order_date, n.clean_status AS status, n.updated_at,
       CASE WHEN e.updated_at IS NULL THEN 'inserted' WHEN e.updated_at <> n.updated_at THEN 'updated' ELSE 'kept' END AS merge_action
FROM valid_orders n LEFT JOIN earlier e USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, clean_status, updated_at, 'deleted'
FROM earlier ANTI JOIN valid_orders USING (order_id)
