WITH gaps AS (
    SELECT *, payment_datetime > lag(payment_datetime) OVER w + INTERVAL 30 MINUTE AS opens
    FROM clean_payments
    WHERE payment_datetime IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY payment_datetime)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY payment_datetime) AS session
    FROM gaps
)
SELECT
    order_id,
    min(payment_datetime) AS session_start,
    max(payment_datetime) AS session_end,
    count(*) AS payment_rows,
    count(*) FILTER (payment_status = 'FAILED') AS failed_rows,
    count(*) FILTER (payment_status = 'SUCCESS') AS success_rows,
    coalesce(sum(paid_amount) FILTER (payment_status = 'SUCCESS'), 0) AS success_sum
FROM numbered
GROUP BY order_id, session
