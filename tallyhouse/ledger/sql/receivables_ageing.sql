WITH owed AS (
    SELECT
        (cut_off - INTERVAL 1 MONTH)::DATE AS month,
        date_diff('minute', order_datetime, cut_off) // 1440 AS age,
        order_amount - (
            SELECT coalesce(sum(paid_amount), 0) FROM successful_payments p
            WHERE p.order_id = o.order_id AND payment_datetime < cut_off
        ) AS outstanding
    FROM upsert_current_orders o
    JOIN generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS ends(cut_off)
        ON order_datetime < cut_off
    WHERE order_amount > 0
)
SELECT
    month,
    CASE
        WHEN age <= 7 THEN '0-7'
        WHEN age <= 30 THEN '8-30'
        WHEN age <= 90 THEN '31-90'
        ELSE '91+'
    END AS bucket,
    count(*) AS open_orders,
    sum(outstanding) AS outstanding_sum
FROM owed
WHERE outstanding >= 0.01
GROUP BY ALL
