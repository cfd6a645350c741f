SELECT * FROM clean_orders WHERE hour(order_datetime) NOT BETWEEN 9 AND 20
