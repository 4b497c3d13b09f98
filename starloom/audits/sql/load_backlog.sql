SELECT source_table, is_active,
       count(*) FILTER (updated_at > last_loaded_ts) AS pending_rows,
       count(DISTINCT id) FILTER (updated_at > last_loaded_ts) AS pending_keys,
       greatest(max(updated_at), last_loaded_ts) AS next_watermark,
       (epoch_us(next_watermark) - epoch_us(last_loaded_ts)) // 1000000 AS lag_seconds,
       count(r.source_table) FILTER (updated_at IS NULL) AS undated_rows
FROM load_control LEFT JOIN source_rows r USING (source_table)
GROUP BY source_table, is_active, last_loaded_ts
