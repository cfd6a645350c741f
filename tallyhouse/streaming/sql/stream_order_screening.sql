WITH screened AS (
    SELECT
        order_id, customer_id, order_datetime, order_amount, exported_at,
        (
            SELECT order_amount NOT BETWEEN lower_fence AND upper_fence
            FROM half_year_amount_quartiles
        ) IS TRUE AS anomaly_outlier_amount,
        (order_amount <= 0) IS TRUE AS nonpositive_amount,
        (hour(order_datetime) NOT BETWEEN 9 AND 20) IS TRUE AS anomaly_offhours,
        (isodow(order_datetime) >= 6) IS TRUE AS anomaly_weekend
    FROM clean_orders
)
SELECT *
FROM screened
WHERE anomaly_outlier_amount OR nonpositive_amount OR anomaly_offhours OR anomaly_weekend
