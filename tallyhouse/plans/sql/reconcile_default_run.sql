SELECT * REPLACE (0::BIGINT AS anomaly_offhours, 0::BIGINT AS anomaly_weekend) FROM daily_report
