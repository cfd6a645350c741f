SELECT * FROM order_view WHERE order_amount <= 0 OR success_sum < 0 OR refund_sum < 0
