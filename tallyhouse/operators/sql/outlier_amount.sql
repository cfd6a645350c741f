SELECT o.*
FROM clean_orders o
JOIN amount_quartiles ON order_amount NOT BETWEEN lower_fence AND upper_fence
