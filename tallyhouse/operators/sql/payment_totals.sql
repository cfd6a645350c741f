SELECT
    order_id,
    coalesce(sum(paid_amount), 0) AS success_sum,
    min(payment_datetime) AS first_success_time,
    list_sort(list(DISTINCT gateway), 'ASC', 'NULLS FIRST') AS gateways_used
FROM successful_payments
GROUP BY order_id
