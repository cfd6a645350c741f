-- The flagged view from 15 June to the midnight that begins 15 July, with fences of its own.
WITH kept AS (
    SELECT *, (order_amount::DECIMAL(28, 4) * 10000)::DOUBLE AS units
    FROM detect_anomalies
    WHERE order_datetime BETWEEN TIMESTAMP '2025-06-15' AND TIMESTAMP '2025-07-15'
), limits AS (
    SELECT quantile_cont(units, 0.25) AS q1, quantile_cont(units, 0.75) AS q3 FROM kept
), fenced AS (
    SELECT * EXCLUDE (units) REPLACE (
        (SELECT units NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) FROM limits)
            IS TRUE AS anomaly_outlier_amount
    )
    FROM kept
)
SELECT
    *,
    anomaly_payment_mismatch::INT + anomaly_over_refund::INT + anomaly_late_refund::INT
        + anomaly_multigateway::INT + anomaly_outlier_amount::INT + anomaly_invalid_amount::INT
        AS standing_count
FROM fenced
