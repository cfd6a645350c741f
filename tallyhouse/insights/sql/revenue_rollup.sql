SELECT
    ['month_channel', 'month', 'channel', 'total'][grouping(month, channel) + 1] AS level,
    month,
    channel,
    count(*) AS orders_placed,
    coalesce(sum(success_sum), 0) AS payments_success_sum,
    coalesce(sum(refund_sum), 0) AS refunds_sum,
    coalesce(sum(success_sum - refund_sum), 0) AS net_revenue,
    count(*) FILTER (standing_count > 0) AS flagged_rows
FROM (
    SELECT
        * REPLACE (nullif(lower(trim(channel, ' ')), '') AS channel),
        date_trunc('month', order_datetime)::DATE AS month
    FROM flag_tallies
    WHERE order_datetime IS NOT NULL
)
GROUP BY CUBE (month, channel)
