-- Every stray payment with every unpaid order that it could be meant for.
SELECT
    payment_id,
    order_id,
    paid_amount AS amount,
    date_diff('minute', order_datetime, payment_datetime) AS gap_minutes
FROM stray_payments
JOIN upsert_current_orders ON order_amount = paid_amount
WHERE gap_minutes BETWEEN 0 AND 1440 AND order_id NOT IN (SELECT order_id FROM successful_payments)
