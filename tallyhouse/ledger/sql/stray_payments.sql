SELECT payment_id, payment_datetime, paid_amount
FROM successful_payments
WHERE payment_datetime IS NOT NULL
  AND paid_amount > 0
  AND order_id NOT IN (SELECT order_id FROM clean_orders)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY payment_datetime, paid_amount) = 1
