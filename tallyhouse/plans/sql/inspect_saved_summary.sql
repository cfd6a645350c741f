-- A default run has the two optional rules off, which makes every statistic of their counts 0.
SELECT
    column_name,
    day_count,
    COLUMNS(* EXCLUDE (column_name, day_count))
        * (column_name NOT IN ('anomaly_offhours', 'anomaly_weekend'))::INT
FROM describe_daily
