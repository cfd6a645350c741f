SELECT
    row_number() OVER (
        ORDER BY order_id, order_datetime NULLS FIRST, order_amount NULLS FIRST
    )::INT AS row_no,
    order_id, order_datetime, order_amount, success_sum, refund_sum, flag_count
FROM flag_tallies
WHERE flag_count > 0
QUALIFY row_no <= 10
