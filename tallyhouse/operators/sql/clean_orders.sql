SELECT DISTINCT * FROM parsed_orders WHERE order_id IS NOT NULL
