SELECT customer_id, clean_name AS name, clean_city AS city, updated_at, c.city IS NULL AS is_city_missing
FROM titled_customers c
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, c.name DESC NULLS LAST, c.city DESC NULLS LAST
) = 1
