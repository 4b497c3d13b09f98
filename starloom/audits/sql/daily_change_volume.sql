WITH changes AS (
    SELECT source_table, id, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS change_date,
           min(change_date) OVER (PARTITION BY source_table, id) AS first_date
    FROM source_rows WHERE id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT source_table, change_date, count(*) AS row_count,
       count(DISTINCT id) FILTER (change_date = first_date) AS keys_inserted,
       count(DISTINCT id) FILTER (change_date > first_date) AS keys_updated,
       CAST(sum(keys_inserted) OVER (PARTITION BY source_table ORDER BY change_date) AS BIGINT) AS keys_total
FROM changes
GROUP BY source_table, change_date
