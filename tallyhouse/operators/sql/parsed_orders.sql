SELECT r.* REPLACE (t.value AS order_datetime, a.value AS order_amount)
FROM raw_orders r
LEFT JOIN readable_times t ON t.text = r.order_datetime
LEFT JOIN readable_amounts a ON a.text = r.order_amount
