SELECT * REPLACE (coalesce(refund_sum, 0) AS refund_sum)
FROM join_refunds
WHERE coalesce(refund_sum, 0) > order_amount
