SELECT * FROM detect_anomalies
