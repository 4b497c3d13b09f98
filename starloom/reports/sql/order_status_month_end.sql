WITH months AS (
    SELECT full_date AS month_end, CAST(full_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS next_month
    FROM days_of_2026 WHERE full_date = last_day(full_date)
)
SELECT month_end, clean_status AS status, count(*) AS order_count, min(order_date) AS oldest_order_date
FROM months JOIN order_versions ON updated_at < next_month AND coalesce(replaced_at, 'infinity') >= next_month
WHERE customer_id IS NOT NULL
GROUP BY month_end, clean_status
