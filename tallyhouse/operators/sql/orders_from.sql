SELECT * FROM clean_orders WHERE order_datetime >= TIMESTAMP '2025-06-15'
