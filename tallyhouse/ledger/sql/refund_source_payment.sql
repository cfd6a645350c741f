SELECT
    refund_id, r.order_id, refund_datetime, refund_amount,
    payment_id, payment_datetime, paid_amount, gateway
FROM (SELECT *, row_number() OVER () AS refund_row FROM clean_refunds) r
LEFT JOIN successful_payments p ON p.order_id = r.order_id AND payment_datetime <= refund_datetime
QUALIFY row_number() OVER (
    PARTITION BY refund_row
    ORDER BY payment_datetime DESC, payment_id DESC,
        paid_amount DESC NULLS LAST, gateway DESC NULLS LAST
) = 1
