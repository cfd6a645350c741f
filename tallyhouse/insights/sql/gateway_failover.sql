WITH followed AS (
    SELECT *, lead(struct_pack(gateway, payment_status, payment_datetime)) OVER w AS retry
    FROM upsert_current_payments
    WHERE payment_datetime IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY payment_datetime, payment_id)
)
SELECT
    gateway AS from_gateway,
    retry.gateway AS to_gateway,
    count(*) AS retries,
    count(*) FILTER (retry.payment_status = 'SUCCESS') AS recovered,
    avg(date_diff('minute', payment_datetime, retry.payment_datetime)) AS mean_gap_minutes
FROM followed
WHERE payment_status = 'FAILED' AND retry IS NOT NULL
GROUP BY 1, 2
