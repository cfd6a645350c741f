SELECT * FROM clean_orders WHERE isodow(order_datetime) >= 6
