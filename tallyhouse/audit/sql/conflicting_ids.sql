WITH cells AS (
    UNPIVOT (SELECT 'orders' AS kind, order_id AS record_id, order_amount AS amount,
        [COLUMNS(*)::VARCHAR] FROM clean_orders) ON * EXCLUDE (kind, record_id, amount)
    UNION ALL
    UNPIVOT (SELECT 'payments' AS kind, payment_id AS record_id, paid_amount AS amount,
        [COLUMNS(*)::VARCHAR] FROM clean_payments) ON * EXCLUDE (kind, record_id, amount)
    UNION ALL
    UNPIVOT (SELECT 'refunds' AS kind, refund_id AS record_id, refund_amount AS amount,
        [COLUMNS(*)::VARCHAR] FROM clean_refunds) ON * EXCLUDE (kind, record_id, amount)
), differing AS (
    SELECT kind, record_id, name, count(*) AS versions, max(amount) - min(amount) AS spread
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT value) > 1
)
SELECT
    kind,
    record_id,
    versions,
    string_agg(name, ',' ORDER BY name) AS differing_columns,
    spread::DECIMAL(38, 4) AS amount_spread
FROM differing
GROUP BY ALL
