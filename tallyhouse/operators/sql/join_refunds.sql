SELECT * FROM clean_orders LEFT JOIN refund_totals USING (order_id)
