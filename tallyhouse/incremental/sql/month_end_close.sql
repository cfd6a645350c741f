WITH closes AS (
    SELECT DISTINCT date_trunc('month', exported_at)::DATE AS close_month
    FROM (SELECT exported_at FROM raw_orders
          UNION SELECT exported_at FROM raw_payments
          UNION SELECT exported_at FROM raw_refunds)
), cutoffs AS (
    SELECT close_month, close_month + INTERVAL 1 MONTH AS cutoff, 1 AS sign FROM closes
    UNION ALL
    SELECT close_month, close_month, -1 FROM closes
), figures AS (
    SELECT close_month, sign, date_trunc('month', o.order_datetime)::DATE AS order_month,
           (SELECT coalesce(sum(paid_amount), 0) FROM successful_payments p
            WHERE p.order_id = o.order_id AND p.exported_at < cutoff) AS paid,
           (SELECT coalesce(sum(refund_amount), 0) FROM clean_refunds r
            WHERE r.order_id = o.order_id AND r.exported_at < cutoff) AS refunded
    FROM cutoffs JOIN clean_orders o ON o.exported_at < cutoff
    WHERE o.order_datetime IS NOT NULL
)
SELECT close_month, order_month,
       sum(sign)::BIGINT AS orders_placed,
       sum(sign * paid)::DECIMAL(38,4) AS payments_success_sum,
       sum(sign * refunded)::DECIMAL(38,4) AS refunds_sum,
       sum(sign * (paid - refunded))::DECIMAL(38,4) AS net_revenue,
       order_month < close_month AS adjustment
FROM figures
GROUP BY close_month, order_month
HAVING orders_placed <> 0 OR payments_success_sum <> 0 OR refunds_sum <> 0
