SELECT
    (h // 24)::INT AS weekday,
    (h % 24)::INT AS hour,
    count(order_id) AS order_rows,
    coalesce(sum(order_amount), 0) AS amount_sum,
    count(*) FILTER (standing_count > 0) AS flagged_rows,
    flagged_rows / nullif(order_rows, 0) AS flagged_share
FROM range(168) AS week(h)
LEFT JOIN flag_tallies t ON h = t.weekday * 24 + hour(order_datetime)
GROUP BY h
