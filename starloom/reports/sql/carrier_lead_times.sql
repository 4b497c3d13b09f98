WITH leads AS (
    SELECT upper(trim(carrier, ' ')) AS carrier, CAST(CAST(shipped_at AT TIME ZONE 'UTC' AS DATE) - order_date AS INTEGER) AS days
    FROM current_shipments JOIN current_orders USING (order_id)
    WHERE shipped_at IS NOT NULL AND order_date IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY carrier, days >= 0 ORDER BY days) AS at_or_below,
           count(*) OVER (PARTITION BY carrier, days >= 0) AS total
    FROM leads
)
SELECT carrier, count(*) AS shipment_count, count(*) FILTER (days < 0) AS negative_count,
       avg(days) FILTER (days >= 0) AS mean_days,
       min(days) FILTER (days >= 0 AND at_or_below * 100 >= total * 50) AS median_days,
       min(days) FILTER (days >= 0 AND at_or_below * 100 >= total * 95) AS p95_days
FROM ranked
GROUP BY carrier
