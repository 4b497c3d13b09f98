WITH watermark AS (SELECT last_loaded_ts FROM load_control WHERE source_table = 'src_orders')
SELECT order_id, customer_id, order_date, status, updated_at,
       CASE WHEN updated_at <= (FROM watermark) THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM order_versions WHERE updated_at <= (FROM watermark)) THEN 'updated'
            ELSE 'inserted' END AS load_action
FROM current_orders
