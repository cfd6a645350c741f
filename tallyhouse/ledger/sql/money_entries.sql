-- Successful payments and refunds under common column names.
SELECT 'payments' AS kind, payment_id AS record_id, order_id, payment_datetime AS event_time,
    paid_amount AS amount
FROM successful_payments
UNION ALL
SELECT 'refunds', refund_id, order_id, refund_datetime, refund_amount FROM clean_refunds
