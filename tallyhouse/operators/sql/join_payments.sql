SELECT * FROM clean_orders LEFT JOIN payment_totals USING (order_id)
