SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'anomaly|weekday|refund'))
FROM detect_anomalies
WHERE anomaly_payment_mismatch
