WITH RECURSIVE signatures AS (
    SELECT DISTINCT customer_id, lower(trim(name, ' ')) AS name, lower(trim(city, ' ')) AS city
    FROM src_customers WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM signatures a JOIN signatures b USING (name, city) WHERE name <> '' AND city <> ''
),
reachable (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM signatures
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
