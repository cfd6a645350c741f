SELECT DISTINCT * FROM parsed_payments WHERE payment_id IS NOT NULL AND order_id IS NOT NULL
