SELECT source_table,
       CASE WHEN id IS NULL AND updated_at IS NULL THEN 'null_both' WHEN id IS NULL THEN 'null_id' ELSE 'null_watermark' END AS reason,
       id AS row_id, updated_at
FROM source_rows
WHERE id IS NULL OR updated_at IS NULL
