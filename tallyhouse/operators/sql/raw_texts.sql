-- Every raw row's time and amount text under common column names.
SELECT 'orders' AS kind, order_id AS record_id, order_datetime AS time, order_amount AS amount
FROM raw_orders
UNION ALL SELECT 'payments', payment_id, payment_datetime, paid_amount FROM raw_payments
UNION ALL SELECT 'refunds', refund_id, refund_datetime, refund_amount FROM raw_refunds
