SELECT * REPLACE (upper(trim(payment_method, ' ')) AS payment_method) FROM src_payments WHERE amount > 0
