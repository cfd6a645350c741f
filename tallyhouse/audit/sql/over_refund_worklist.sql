WITH running AS (
    SELECT
        order_id,
        refund_datetime,
        sum(coalesce(refund_amount, 0)) OVER (PARTITION BY order_id ORDER BY refund_datetime)
            AS so_far
    FROM clean_refunds
    WHERE refund_datetime IS NOT NULL
)
SELECT
    order_id,
    order_amount,
    success_sum,
    refund_sum,
    refund_sum - order_amount AS over_amount,
    refund_sum - success_sum AS over_paid,
    anomaly_over_refund,
    (
        SELECT min(refund_datetime) FROM running r
        WHERE r.order_id = v.order_id AND so_far > v.order_amount
    ) AS crossed_at
FROM detect_anomalies v
WHERE order_id IN (SELECT order_id FROM clean_refunds)
  AND (refund_sum > order_amount OR refund_sum > success_sum)
