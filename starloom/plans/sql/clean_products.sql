SELECT category_id, product_id, product_name, updated_at, category_name FROM named_products
