SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_sk, customer_id,
       clean_name AS name, clean_city AS city, clean_city IS NULL AS is_city_missing
FROM current_customers
