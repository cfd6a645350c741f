WITH RECURSIVE passes AS (
    SELECT
        0 AS round_no,
        -1::BIGINT AS amount_count,
        NULL::DECIMAL(28, 7) AS lower_fence,
        NULL::DECIMAL(28, 7) AS upper_fence,
        list(order_amount::DECIMAL(22, 4) ORDER BY order_amount) AS a
    FROM clean_orders
    WHERE order_amount IS NOT NULL
    UNION ALL
    SELECT round_no + 1, len(a), low, high, list_filter(a, lambda x: x BETWEEN low AND high)
    FROM (
        SELECT
            *,
            len(a) - 1 AS top,
            a[top // 4 + 1]
                + (a[(top + 3) // 4 + 1] - a[top // 4 + 1]) * (top % 4)::INT * 0.25 AS q1,
            a[3 * top // 4 + 1]
                + (a[(3 * top + 3) // 4 + 1] - a[3 * top // 4 + 1]) * (3 * top % 4)::INT * 0.25
                AS q3,
            (q1 - 1.5 * (q3 - q1))::DECIMAL(28, 7) AS low,
            (q3 + 1.5 * (q3 - q1))::DECIMAL(28, 7) AS high
        FROM passes
        WHERE len(a) <> amount_count
    )
)
SELECT * EXCLUDE (a), amount_count - len(a) AS removed_count FROM passes WHERE round_no > 0
