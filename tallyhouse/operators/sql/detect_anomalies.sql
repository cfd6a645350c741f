-- round() takes ties away from zero; those whose even neighbour lies towards zero are cut instead.
SELECT
    v.*,
    (isodow(order_datetime) - 1)::INT AS weekday,
    if(abs(order_amount) % 0.02 = 0.005, trunc(order_amount, 2), round(order_amount, 2))
        IS DISTINCT FROM
        if(abs(success_sum) % 0.02 = 0.005, trunc(success_sum, 2), round(success_sum, 2))
        AS anomaly_payment_mismatch,
    coalesce(refund_sum > order_amount, false) AS anomaly_over_refund,
    coalesce(first_refund_time >= order_datetime + INTERVAL 192 HOUR, false) AS anomaly_late_refund,
    coalesce(len(gateways_used) > 1, false) AS anomaly_multigateway,
    coalesce(
        order_amount < (SELECT lower_fence FROM amount_quartiles)
            OR order_amount > (SELECT upper_fence FROM amount_quartiles),
        false
    ) AS anomaly_outlier_amount,
    coalesce(order_amount <= 0 OR success_sum < 0 OR refund_sum < 0, false)
        AS anomaly_invalid_amount,
    coalesce(hour(order_datetime) NOT BETWEEN 9 AND 20, false) AS anomaly_offhours,
    coalesce(isodow(order_datetime) >= 6, false) AS anomaly_weekend
FROM order_view v
