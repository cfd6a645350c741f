WITH times AS (
    SELECT 'order_datetime' AS column_name, order_datetime AS text FROM raw_orders
    UNION ALL SELECT 'payment_datetime', payment_datetime FROM raw_payments
    UNION ALL SELECT 'refund_datetime', refund_datetime FROM raw_refunds
), amounts AS (
    SELECT 'order_amount' AS column_name, order_amount AS text FROM raw_orders
    UNION ALL SELECT 'paid_amount', paid_amount FROM raw_payments
    UNION ALL SELECT 'refund_amount', refund_amount FROM raw_refunds
), failed AS (
    SELECT column_name, text FROM times LEFT JOIN readable_times USING (text)
    WHERE value IS NULL
    UNION ALL
    SELECT column_name, text FROM amounts LEFT JOIN readable_amounts USING (text)
    WHERE value IS NULL
)
SELECT
    column_name,
    regexp_replace(regexp_replace(text, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS row_count,
    count(DISTINCT text) AS distinct_values,
    min(text) AS example
FROM failed
WHERE text IS NOT NULL
GROUP BY ALL
