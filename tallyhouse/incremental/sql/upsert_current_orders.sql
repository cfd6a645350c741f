SELECT *
FROM clean_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY exported_at DESC, order_datetime DESC NULLS LAST, order_amount DESC NULLS LAST,
        customer_id DESC NULLS LAST, channel DESC NULLS LAST, order_note DESC NULLS LAST
) = 1
