SELECT
    order_id,
    coalesce(sum(refund_amount), 0) AS refund_sum,
    min(refund_datetime) AS first_refund_time
FROM clean_refunds
GROUP BY order_id
