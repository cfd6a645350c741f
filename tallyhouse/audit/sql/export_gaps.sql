WITH arrivals AS (
    SELECT 'orders' AS kind, exported_at FROM raw_orders
    UNION ALL SELECT 'payments', exported_at FROM raw_payments
    UNION ALL SELECT 'refunds', exported_at FROM raw_refunds
), rates AS (
    SELECT kind, count(*) / (date_diff('minute', min(exported_at), max(exported_at)) + 15) AS rate
    FROM arrivals
    GROUP BY kind
)
SELECT
    kind,
    lag(exported_at) OVER (PARTITION BY kind ORDER BY exported_at) AS silent_from,
    exported_at AS silent_until,
    (date_diff('minute', silent_from, silent_until) - 15) * rate AS expected_rows
FROM arrivals
JOIN rates USING (kind)
QUALIFY expected_rows >= 50
