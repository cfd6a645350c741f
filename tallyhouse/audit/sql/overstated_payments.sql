SELECT
    order_id,
    success_sum,
    coalesce(standing, 0) AS standing_sum,
    success_sum - standing_sum AS overstated
FROM payment_totals
LEFT JOIN (
    SELECT order_id, sum(paid_amount) AS standing
    FROM upsert_current_payments
    WHERE payment_status = 'SUCCESS'
    GROUP BY order_id
) USING (order_id)
WHERE overstated <> 0
