SELECT
    date,
    row_number() OVER (PARTITION BY date ORDER BY exposure DESC, order_id, order_amount)::INT
        AS row_no,
    order_id, order_amount, success_sum, refund_sum, exposure
FROM (
    SELECT
        *,
        order_datetime::DATE AS date,
        greatest(abs(success_sum - order_amount), refund_sum - order_amount) AS exposure
    FROM detect_anomalies
    WHERE order_datetime IS NOT NULL
      AND order_amount IS NOT NULL
      AND (anomaly_payment_mismatch OR anomaly_over_refund)
)
QUALIFY row_no <= 5
