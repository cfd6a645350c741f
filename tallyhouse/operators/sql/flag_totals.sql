SELECT flag, flagged_rows, total_rows
FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows, coalesce(count_if(COLUMNS('^anomaly_')), 0)::BIGINT
        FROM detect_anomalies
    ) ON * EXCLUDE (total_rows) INTO NAME flag VALUE flagged_rows
)
