SELECT
    unnest(['summary', 'anomalies', 'report_details']) AS output,
    unnest([days, flagged, flagged]) AS row_count,
    flag_count
FROM (
    SELECT
        count(DISTINCT order_datetime::DATE) AS days,
        count(*) FILTER (standing_count > 0) AS flagged,
        coalesce(sum(standing_count), 0)::BIGINT AS flag_count
    FROM midsummer_orders
)
