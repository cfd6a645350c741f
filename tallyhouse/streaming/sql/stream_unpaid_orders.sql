SELECT
    o.order_id,
    order_datetime,
    count(DISTINCT payment_id) FILTER (payment_status = 'FAILED') AS failed_attempts
FROM clean_orders o
LEFT JOIN clean_payments p
    ON p.order_id = o.order_id
    AND payment_datetime BETWEEN order_datetime AND order_datetime + INTERVAL 60 MINUTE
WHERE order_datetime IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (payment_status = 'SUCCESS') = 0
