SELECT * FROM join_refunds WHERE first_refund_time >= order_datetime + INTERVAL 192 HOUR
