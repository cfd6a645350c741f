WITH spans AS (
    SELECT
        *,
        sum(amount) OVER (
            PARTITION BY kind, order_id ORDER BY event_time, record_id ROWS UNBOUNDED PRECEDING
        ) AS high,
        high - amount AS low
    FROM money_entries
    WHERE event_time IS NOT NULL AND amount > 0
), cover AS (
    SELECT order_id, record_id, low, high FROM spans WHERE kind = 'payments'
    UNION ALL
    SELECT order_id, NULL, coalesce(max(high) FILTER (kind = 'payments'), 0), max(high)
    FROM spans
    GROUP BY order_id
)
SELECT
    order_id,
    r.record_id AS refund_id,
    p.record_id AS payment_id,
    sum(least(r.high, p.high) - greatest(r.low, p.low)) AS allocated
FROM spans r
JOIN cover p USING (order_id)
WHERE r.kind = 'refunds' AND least(r.high, p.high) > greatest(r.low, p.low)
GROUP BY ALL
