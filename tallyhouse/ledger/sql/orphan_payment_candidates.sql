SELECT
    payment_id,
    payment_datetime,
    paid_amount,
    count(order_id) AS candidate_count,
    first(order_id ORDER BY gap_minutes, order_id) AS best_order_id,
    min(gap_minutes) AS gap_minutes
FROM stray_payments
LEFT JOIN candidate_pairs USING (payment_id)
GROUP BY ALL
