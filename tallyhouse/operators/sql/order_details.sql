SELECT
    order_id,
    customer_id,
    list(struct_pack(reason, evidence, suggested_action) ORDER BY reason_no) AS anomalies
FROM explained_flags
GROUP BY order_row, order_id, customer_id
