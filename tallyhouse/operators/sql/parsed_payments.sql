SELECT r.* REPLACE (t.value AS payment_datetime, a.value AS paid_amount)
FROM raw_payments r
LEFT JOIN readable_times t ON t.text = r.payment_datetime
LEFT JOIN readable_amounts a ON a.text = r.paid_amount
