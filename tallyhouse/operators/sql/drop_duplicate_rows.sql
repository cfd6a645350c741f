SELECT DISTINCT * FROM parsed_orders
