SELECT
    customer_id,
    count(*) AS order_rows,
    count(DISTINCT order_id) AS distinct_orders,
    min(order_datetime) AS first_order_time,
    max(order_datetime) AS last_order_time,
    sum(success_sum) AS paid_sum,
    sum(refund_sum) AS refunded_sum,
    if(paid_sum > 0, refunded_sum::DOUBLE / paid_sum::DOUBLE, NULL) AS refund_ratio,
    count(*) FILTER (standing_count > 0) AS flagged_rows,
    bool_or(anomaly_payment_mismatch)::INT + bool_or(anomaly_over_refund)::INT
        + bool_or(anomaly_late_refund)::INT + bool_or(anomaly_multigateway)::INT
        + bool_or(anomaly_outlier_amount)::INT + bool_or(anomaly_invalid_amount)::INT AS rules_hit
FROM flag_tallies
WHERE customer_id IS NOT NULL
GROUP BY customer_id
