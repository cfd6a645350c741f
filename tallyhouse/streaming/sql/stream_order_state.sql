WITH ids AS (
    SELECT order_id FROM clean_orders
    UNION SELECT order_id FROM clean_payments
    UNION SELECT order_id FROM clean_refunds
)
SELECT
    ids.order_id,
    count(v.order_id) AS order_rows,
    coalesce(p.success_sum, 0) AS success_sum,
    coalesce(r.refund_sum, 0) AS refund_sum,
    coalesce(len(p.gateways_used), 0)::INT AS gateway_count,
    r.first_refund_time,
    bool_or(anomaly_payment_mismatch) IS TRUE AS anomaly_payment_mismatch,
    bool_or(anomaly_over_refund) IS TRUE AS anomaly_over_refund,
    bool_or(anomaly_late_refund) IS TRUE AS anomaly_late_refund,
    bool_or(anomaly_multigateway) IS TRUE AS anomaly_multigateway
FROM ids
LEFT JOIN payment_totals p ON p.order_id = ids.order_id
LEFT JOIN refund_totals r ON r.order_id = ids.order_id
LEFT JOIN detect_anomalies v ON v.order_id = ids.order_id
GROUP BY ALL
