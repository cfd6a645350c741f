SELECT
    * EXCLUDE (weekday, anomaly_offhours, anomaly_weekend, standing_count)
        REPLACE (nullif(channel, '') AS channel, nullif(order_note, '') AS order_note),
    hour(order_datetime)::INT AS hour,
    minute(order_datetime)::INT AS minute,
    anomaly_offhours,
    weekday,
    anomaly_weekend
FROM midsummer_orders
WHERE standing_count > 0 OR anomaly_offhours OR anomaly_weekend
