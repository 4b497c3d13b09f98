SELECT source_table, target_table, tier, watermark_col, primary_key,
       TIMESTAMPTZ '1900-01-01 00:00:00+00' AS last_loaded_ts, true AS is_active,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position)
        FROM information_schema.columns WHERE table_name = source_table) AS source_columns
FROM load_control
