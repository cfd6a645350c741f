WITH cells AS (
    SELECT
        date_trunc('month', payment_datetime)::DATE AS month,
        nullif(lower(trim(gateway, ' ')), '') AS gateway,
        count(*) AS attempts,
        count(*) FILTER (payment_status = 'SUCCESS') AS successes,
        count(*) FILTER (payment_status = 'FAILED') AS failures,
        count(DISTINCT order_id) AS distinct_orders,
        coalesce(sum(paid_amount) FILTER (payment_status = 'SUCCESS'), 0) AS success_sum
    FROM upsert_current_payments
    GROUP BY 1, 2
)
SELECT
    *,
    successes / attempts AS success_rate,
    success_sum::DOUBLE / nullif(sum(success_sum) OVER (PARTITION BY month), 0)::DOUBLE
        AS money_share
FROM cells
