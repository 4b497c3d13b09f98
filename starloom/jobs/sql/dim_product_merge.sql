WITH earlier AS (
    SELECT product_id, (trim(product_name, ' '), category_id, coalesce(trim(category_name, ' '), 'Uncategorized')) AS state
    FROM earlier_products LEFT JOIN earlier_categories USING (category_id)
)
SELECT sha256(CAST(product_id AS VARCHAR)) AS product_sk, product_id, product_name, category_id, category_name,
       CASE WHEN state IS NULL THEN 'inserted'
            WHEN state IS DISTINCT FROM (product_name, category_id, category_name) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM named_products LEFT JOIN earlier USING (product_id)
