WITH sorted AS (
    SELECT list(order_amount::DECIMAL(28, 4) ORDER BY order_amount) AS a, count(*) - 1 AS top
    FROM clean_orders
    WHERE order_amount IS NOT NULL
), limits AS (
    SELECT
        top + 1 AS amount_count,
        a[top // 4 + 1] + (a[(top + 3) // 4 + 1] - a[top // 4 + 1]) * (top % 4)::INT * 0.25 AS q1,
        a[3 * top // 4 + 1]
            + (a[(3 * top + 3) // 4 + 1] - a[3 * top // 4 + 1]) * (3 * top % 4)::INT * 0.25 AS q3,
        (q1 - 1.5 * (q3 - q1))::DECIMAL(28, 7) AS lower_fence,
        (q3 + 1.5 * (q3 - q1))::DECIMAL(28, 7) AS upper_fence
    FROM sorted
)
SELECT
    * REPLACE (q1::DECIMAL(28, 7) AS q1, q3::DECIMAL(28, 7) AS q3),
    (SELECT count(*) FROM clean_orders WHERE order_amount < lower_fence) AS below_count,
    (SELECT count(*) FROM clean_orders WHERE order_amount > upper_fence) AS above_count
FROM limits
