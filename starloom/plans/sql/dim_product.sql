SELECT sha256(CAST(product_id AS VARCHAR)) AS product_sk, product_id, product_name, category_id, category_name
FROM named_products
