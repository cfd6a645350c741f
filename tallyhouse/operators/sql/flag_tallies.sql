-- Every order row with its number of standing flags and of all flags.
SELECT
    *,
    anomaly_payment_mismatch::INT + anomaly_over_refund::INT + anomaly_late_refund::INT
        + anomaly_multigateway::INT + anomaly_outlier_amount::INT + anomaly_invalid_amount::INT
        AS standing_count,
    standing_count + anomaly_offhours::INT + anomaly_weekend::INT AS flag_count
FROM detect_anomalies
