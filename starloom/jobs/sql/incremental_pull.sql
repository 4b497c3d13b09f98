SELECT *
FROM src_order_items
WHERE updated_at > (SELECT last_loaded_ts FROM load_control WHERE source_table = 'src_order_items')
