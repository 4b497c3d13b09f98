SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_sk, customer_id,
       n.clean_name AS name, n.clean_city AS city, n.city IS NULL AS is_city_missing,
       CASE WHEN e.updated_at IS NULL THEN 'inserted'
            WHEN (e.clean_name, e.clean_city) IS DISTINCT FROM (n.clean_name, n.clean_city) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM current_customers n LEFT JOIN earlier_customers e USING (customer_id)
