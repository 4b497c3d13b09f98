WITH RECURSIVE starts (round_no, first_ts) AS (
    SELECT 1, min(updated_at) FROM src_orders WHERE updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00'
    UNION ALL
    SELECT round_no + 1, (SELECT min(updated_at) FROM src_orders WHERE updated_at >= first_ts + INTERVAL 2160 HOURS)
    FROM starts WHERE first_ts IS NOT NULL
),
pulled AS (
    SELECT *, round_no = min(round_no) OVER (PARTITION BY order_id) AS is_new
    FROM starts JOIN src_orders ON updated_at >= first_ts AND updated_at < first_ts + INTERVAL 2160 HOURS
)
SELECT round_no, first_ts, max(updated_at) AS last_loaded_ts, count(*) AS rows_loaded,
       count(DISTINCT order_id) FILTER (is_new) AS keys_inserted,
       count(DISTINCT order_id) FILTER (NOT is_new) AS keys_updated,
       CAST(sum(keys_inserted) OVER (ORDER BY round_no) AS BIGINT) AS target_rows
FROM pulled
GROUP BY round_no, first_ts
