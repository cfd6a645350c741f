SELECT
    order_id,
    customer_id,
    order_datetime,
    count(*) OVER w AS recent_orders,
    coalesce(sum(order_amount) OVER w, 0) AS recent_amount
FROM upsert_current_orders
WHERE customer_id IS NOT NULL AND order_datetime IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_datetime RANGE INTERVAL 60 MINUTE PRECEDING)
QUALIFY recent_orders >= 4
