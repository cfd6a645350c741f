SELECT
    order_datetime::DATE AS date,
    count(*) AS orders_placed,
    sum(success_sum) AS payments_success_sum,
    sum(refund_sum) AS refunds_sum,
    sum(success_sum - refund_sum) AS net_revenue
FROM order_view
WHERE order_datetime IS NOT NULL
GROUP BY 1
