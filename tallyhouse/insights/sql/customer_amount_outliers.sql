WITH sorted AS (
    SELECT
        customer_id,
        list(order_amount::DECIMAL(28, 4) ORDER BY order_amount) AS a,
        count(*) - 1 AS top
    FROM clean_orders
    WHERE order_amount IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) >= 8
), limits AS (
    SELECT
        customer_id,
        top + 1 AS customer_rows,
        a[top // 4 + 1] + (a[(top + 3) // 4 + 1] - a[top // 4 + 1]) * (top % 4)::INT * 0.25 AS q1,
        a[3 * top // 4 + 1]
            + (a[(3 * top + 3) // 4 + 1] - a[3 * top // 4 + 1]) * (3 * top % 4)::INT * 0.25 AS q3,
        (q1 - 1.5 * (q3 - q1))::DECIMAL(28, 7) AS lower_fence,
        (q3 + 1.5 * (q3 - q1))::DECIMAL(28, 7) AS upper_fence
    FROM sorted
)
SELECT
    order_id, customer_id, order_amount, customer_rows,
    lower_fence, upper_fence, anomaly_outlier_amount
FROM detect_anomalies
JOIN limits USING (customer_id)
WHERE order_amount NOT BETWEEN lower_fence AND upper_fence
