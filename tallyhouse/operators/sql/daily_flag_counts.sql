SELECT order_datetime::DATE AS date, count_if(COLUMNS('^anomaly_'))::BIGINT
FROM detect_anomalies
WHERE order_datetime IS NOT NULL
GROUP BY 1
