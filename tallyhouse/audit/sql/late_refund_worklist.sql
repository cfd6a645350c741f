SELECT
    refund_id,
    order_id,
    order_datetime,
    refund_datetime,
    refund_amount,
    date_diff('minute', order_datetime, refund_datetime) // 1440 AS days_after,
    anomaly_late_refund
FROM clean_refunds
JOIN detect_anomalies USING (order_id)
WHERE refund_datetime >= order_datetime + INTERVAL 192 HOUR
