SELECT
    *,
    lag(refund_id) OVER w AS previous_refund_id,
    date_diff('minute', lag(refund_datetime) OVER w, refund_datetime) AS gap_minutes
FROM (
    SELECT DISTINCT refund_id, order_id, refund_datetime, refund_amount
    FROM clean_refunds
    WHERE refund_datetime IS NOT NULL AND refund_amount > 0
)
WINDOW w AS (PARTITION BY order_id, refund_amount ORDER BY refund_datetime, refund_id)
QUALIFY previous_refund_id <> refund_id AND gap_minutes <= 1440
