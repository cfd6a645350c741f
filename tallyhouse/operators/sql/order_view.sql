SELECT
    o.*,
    coalesce(p.success_sum, 0) AS success_sum,
    p.first_success_time,
    p.gateways_used,
    coalesce(r.refund_sum, 0) AS refund_sum,
    r.first_refund_time
FROM clean_orders o
LEFT JOIN payment_totals p USING (order_id)
LEFT JOIN refund_totals r USING (order_id)
