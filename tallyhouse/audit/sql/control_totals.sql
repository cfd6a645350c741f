WITH distinct_rows AS (
    SELECT 'payments' AS kind, payment_id AS own_id, order_id, paid_amount AS amount, copies
    FROM (SELECT *, count(*) AS copies FROM parsed_payments GROUP BY ALL)
    WHERE payment_status = 'SUCCESS'
    UNION ALL
    SELECT 'refunds', refund_id, order_id, refund_amount, copies
    FROM (SELECT *, count(*) AS copies FROM parsed_refunds GROUP BY ALL)
), classed AS (
    SELECT *, own_id IS NOT NULL AND order_id IS NOT NULL AS keyed
    FROM distinct_rows
    LEFT JOIN (SELECT order_id, count(order_datetime) AS k FROM clean_orders GROUP BY 1)
        USING (order_id)
), reported AS (
    SELECT 'payments' AS kind, coalesce(sum(payments_success_sum), 0) AS reported_sum
    FROM daily_summary
    UNION ALL
    SELECT 'refunds', coalesce(sum(refunds_sum), 0) FROM daily_summary
)
SELECT
    kind,
    coalesce(sum(amount * copies), 0) AS raw_sum,
    coalesce(sum(amount * (copies - 1)), 0) AS duplicate_sum,
    coalesce(sum(amount) FILTER (NOT keyed), 0) AS keyless_sum,
    coalesce(sum(amount) FILTER (keyed AND k IS NULL), 0) AS orphan_sum,
    coalesce(sum(amount) FILTER (keyed AND k = 0), 0) AS undated_sum,
    coalesce(sum(amount * (k - 1)) FILTER (keyed AND k > 1), 0) AS repeated_sum,
    reported_sum
FROM reported
LEFT JOIN classed USING (kind)
GROUP BY kind, reported_sum
