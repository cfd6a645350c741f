WITH attempts AS (
    SELECT
        order_id,
        count(*) AS payment_rows,
        sum(paid_amount) FILTER (
            payment_status <> 'SUCCESS'
            AND translate(trim(payment_status, ' '), 'suce', 'SUCE') = 'SUCCESS'
        ) AS misspelled_sum
    FROM clean_payments
    GROUP BY order_id
)
SELECT
    order_id,
    order_datetime,
    order_amount,
    success_sum,
    success_sum - order_amount AS gap,
    CASE
        WHEN order_amount IS NULL THEN 'no_amount'
        WHEN payment_rows IS NULL THEN 'no_payment'
        WHEN gateways_used IS NULL THEN 'no_success'
        WHEN gap < 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS cause,
    coalesce(payment_rows, 0) AS payment_rows,
    coalesce(misspelled_sum, 0) AS misspelled_sum
FROM detect_anomalies
LEFT JOIN attempts USING (order_id)
WHERE anomaly_payment_mismatch
