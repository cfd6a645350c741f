WITH sales AS (
    SELECT
        order_id,
        order_datetime,
        date_trunc('month', order_datetime)::DATE AS month,
        coalesce(sum(order_amount) OVER (PARTITION BY month), 0) AS cohort_amount
    FROM upsert_current_orders
    WHERE order_datetime IS NOT NULL
), weeks AS (
    SELECT
        month,
        (date_diff('minute', order_datetime, refund_datetime) // 10080)::INT AS week_no,
        cohort_amount,
        count(*) AS refund_rows,
        coalesce(sum(refund_amount), 0) AS refund_sum
    FROM sales
    JOIN clean_refunds USING (order_id)
    WHERE refund_datetime >= order_datetime
    GROUP BY ALL
)
SELECT
    *,
    sum(refund_sum) OVER (PARTITION BY month ORDER BY week_no) AS cumulative_sum,
    if(cohort_amount > 0, cumulative_sum::DOUBLE / cohort_amount::DOUBLE, NULL) AS cumulative_share
FROM weeks
