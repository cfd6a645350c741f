WITH figures AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (date))::DOUBLE FROM daily_report) ON *
), names AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (date))) FROM daily_report)
    ON * INTO NAME name VALUE day_count
)
SELECT
    name AS column_name,
    day_count,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM names
LEFT JOIN figures USING (name)
GROUP BY ALL
