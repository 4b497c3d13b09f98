WITH stays AS (
    FROM order_versions WHERE replaced_at IS DISTINCT FROM updated_at
    QUALIFY clean_status IS DISTINCT FROM lag(clean_status) OVER (PARTITION BY order_id ORDER BY updated_at)
),
moves AS (
    SELECT order_id, clean_status AS from_status, lead(clean_status) OVER timeline AS to_status,
           epoch_us(lead(updated_at) OVER timeline) - epoch_us(updated_at) AS micros
    FROM stays WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_at)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       avg(micros) / 3600e6 AS mean_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
