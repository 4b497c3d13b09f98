WITH shipped AS (
    SELECT order_id, count(*) AS shipments, min(shipped_at) AS first_shipped_at, max(shipped_at) AS last_shipped_at
    FROM current_shipments GROUP BY order_id
),
returned AS (SELECT order_id, count(*) AS times_returned FROM current_returns GROUP BY order_id)
SELECT order_id, customer_id, order_date, clean_status AS status,
       CAST(coalesce(total_paid, 0) AS DECIMAL(20, 2)) AS total_paid,
       coalesce(shipments, 0) AS shipment_count, first_shipped_at, last_shipped_at,
       coalesce(times_returned, 0) AS return_count,
       CAST(coalesce(total_refunded, 0) AS DECIMAL(20, 2)) AS total_refunded
FROM valid_orders
LEFT JOIN paid_orders USING (order_id)
LEFT JOIN shipped USING (order_id)
LEFT JOIN returned USING (order_id)
LEFT JOIN refunded_orders USING (order_id)
