WITH totals AS (
    SELECT source_table, count(content) AS row_count, count(content) - count(DISTINCT content) AS repeated_rows,
           count(DISTINCT id) AS distinct_ids
    FROM source_tables LEFT JOIN source_rows USING (source_table) GROUP BY ALL
),
ids AS (SELECT source_table, id, count(*) AS n FROM source_rows WHERE id IS NOT NULL GROUP BY ALL),
conflicts AS (
    SELECT source_table FROM source_rows WHERE id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY source_table, id, updated_at HAVING count(DISTINCT content) > 1
)
SELECT *,
       (SELECT count(*) FROM ids WHERE source_table = t.source_table AND n > 1) AS multi_row_ids,
       (SELECT coalesce(max(n), 0) FROM ids WHERE source_table = t.source_table) AS max_rows_per_id,
       (SELECT count(*) FROM conflicts WHERE source_table = t.source_table) AS conflicting_ties
FROM totals t
