SELECT DISTINCT customer_id, instrument_id
FROM clean_orders
JOIN clean_payments USING (order_id)
WHERE customer_id IS NOT NULL AND instrument_id IS NOT NULL
