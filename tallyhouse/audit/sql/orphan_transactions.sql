SELECT *
FROM (
    SELECT 'payments' AS kind, payment_id AS record_id, order_id, payment_datetime AS event_time,
        paid_amount AS amount, payment_status, gateway
    FROM clean_payments
    UNION ALL
    SELECT 'refunds', refund_id, order_id, refund_datetime, refund_amount, NULL, NULL
    FROM clean_refunds
)
WHERE order_id NOT IN (SELECT order_id FROM clean_orders)
