WITH known AS (
    SELECT order_item_id, order_id, customer_id, product_id,
           customer_id IN (SELECT customer_id FROM earlier_customers) AS had_customer,
           customer_id IN (SELECT customer_id FROM current_customers) AS has_customer,
           (product_id IN (SELECT product_id FROM earlier_products)) IS TRUE AS had_product,
           (product_id IN (SELECT product_id FROM current_products)) IS TRUE AS has_product
    FROM earlier_items JOIN earlier_orders USING (order_id)
    WHERE qty > 0 AND price > 0 AND customer_id IS NOT NULL
)
SELECT order_item_id, order_id,
       CASE WHEN has_customer THEN sha256(CAST(customer_id AS VARCHAR)) END AS customer_sk,
       CASE WHEN has_product THEN sha256(CAST(product_id AS VARCHAR)) END AS product_sk,
       CAST(has_customer <> had_customer AS INTEGER) + CAST(has_product <> had_product AS INTEGER) AS keys_filled,
       has_customer AND has_product AS is_complete
FROM known
WHERE NOT (had_customer AND had_product)
