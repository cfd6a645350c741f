SELECT *
FROM clean_payments
QUALIFY row_number() OVER (
    PARTITION BY payment_id
    ORDER BY exported_at DESC, payment_status DESC NULLS LAST, payment_datetime DESC NULLS LAST,
        paid_amount DESC NULLS LAST, order_id DESC, gateway DESC NULLS LAST,
        instrument_id DESC NULLS LAST
) = 1
