SELECT
    date_trunc('month', order_datetime)::DATE AS month,
    count(*) AS order_rows,
    count(*) FILTER (wait IS NULL) AS untimed_rows,
    count(*) FILTER (wait < 0) AS early_rows,
    count(*) FILTER (wait >= 0) AS timed_rows,
    quantile_cont(wait, 0.5) FILTER (wait >= 0) AS p50_minutes,
    quantile_cont(wait, 0.9) FILTER (wait >= 0) AS p90_minutes,
    quantile_cont(wait, 0.99) FILTER (wait >= 0) AS p99_minutes
FROM (SELECT *, date_diff('minute', order_datetime, first_success_time) AS wait FROM order_view)
WHERE order_datetime IS NOT NULL
GROUP BY 1
