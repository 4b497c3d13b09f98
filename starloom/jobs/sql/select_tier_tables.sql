SELECT source_table, target_table, watermark_col, primary_key,
       CAST(last_loaded_ts AT TIME ZONE 'UTC' AS VARCHAR) AS last_loaded_ts
FROM load_control
WHERE tier = 3 AND is_active
