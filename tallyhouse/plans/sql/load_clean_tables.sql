WITH distinct_rows AS (
    SELECT 'orders' AS kind, order_id IS NOT NULL AS keyed, order_datetime AS time,
        order_amount AS amount, copies
    FROM (SELECT *, count(*) AS copies FROM parsed_orders GROUP BY ALL)
    UNION ALL
    SELECT 'payments', payment_id IS NOT NULL AND order_id IS NOT NULL, payment_datetime,
        paid_amount, copies
    FROM (SELECT *, count(*) AS copies FROM parsed_payments GROUP BY ALL)
    UNION ALL
    SELECT 'refunds', refund_id IS NOT NULL AND order_id IS NOT NULL, refund_datetime,
        refund_amount, copies
    FROM (SELECT *, count(*) AS copies FROM parsed_refunds GROUP BY ALL)
)
SELECT
    kind,
    coalesce(sum(copies), 0)::BIGINT AS raw_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (NOT keyed) AS keyless_rows,
    count(*) FILTER (keyed) AS clean_rows,
    count(*) FILTER (keyed AND time IS NULL) AS null_times,
    count(*) FILTER (keyed AND amount IS NULL) AS null_amounts
FROM unnest(['orders', 'payments', 'refunds']) AS kinds(kind)
LEFT JOIN distinct_rows USING (kind)
GROUP BY kind
