SELECT
    gateway,
    time_bucket(INTERVAL 15 MINUTE, payment_datetime) - to_minutes(15 * back) AS window_start,
    count(*) AS attempts,
    count(*) FILTER (payment_status = 'FAILED') AS failures,
    attempts >= 5 AND failures * 2 > attempts AS outage
FROM clean_payments, range(4) AS quarters(back)
WHERE payment_datetime IS NOT NULL AND payment_status IN ('SUCCESS', 'FAILED')
GROUP BY 1, 2
