SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_sk, * FROM customer_periods
