SELECT order_id, customer_id, order_date, clean_status AS status, updated_at
FROM labelled_orders
WHERE customer_id IS NOT NULL
