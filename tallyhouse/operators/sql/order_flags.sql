-- One row per order row and flag, raised or not.
UNPIVOT (SELECT row_number() OVER () AS order_row, * FROM detect_anomalies)
ON COLUMNS('^anomaly_') INTO NAME flag VALUE raised
