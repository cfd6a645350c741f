SELECT
    *,
    lag(payment_id) OVER w AS previous_payment_id,
    date_diff('minute', lag(payment_datetime) OVER w, payment_datetime) AS gap_minutes
FROM (
    SELECT DISTINCT payment_id, order_id, payment_datetime, paid_amount
    FROM successful_payments
    WHERE payment_datetime IS NOT NULL AND paid_amount > 0
)
WINDOW w AS (PARTITION BY order_id, paid_amount ORDER BY payment_datetime, payment_id)
QUALIFY previous_payment_id <> payment_id AND gap_minutes <= 10
