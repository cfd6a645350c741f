SELECT r.* REPLACE (t.value AS refund_datetime, a.value AS refund_amount)
FROM raw_refunds r
LEFT JOIN readable_times t ON t.text = r.refund_datetime
LEFT JOIN readable_amounts a ON a.text = r.refund_amount
