WITH ids AS (
    SELECT source_table, id, count(*) FILTER (updated_at > last_loaded_ts) AS pulled,
           bool_or(updated_at <= last_loaded_ts) AS was_stored, max(updated_at) AS latest
    FROM source_rows JOIN load_control USING (source_table)
    WHERE updated_at IS NOT NULL
    GROUP BY source_table, id
)
SELECT source_table, tier,
       CAST(coalesce(sum(pulled), 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(sum(pulled) FILTER (id IS NULL), 0) AS BIGINT) AS rows_rejected,
       count(id) FILTER (NOT was_stored) AS keys_inserted,
       count(id) FILTER (was_stored AND pulled > 0) AS keys_updated,
       count(id) AS target_rows,
       greatest(max(latest), c.last_loaded_ts) AS last_loaded_ts
FROM load_control c LEFT JOIN ids USING (source_table)
WHERE is_active
GROUP BY source_table, tier, c.last_loaded_ts
