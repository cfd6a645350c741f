SELECT * FROM clean_payments WHERE payment_status = 'SUCCESS'
