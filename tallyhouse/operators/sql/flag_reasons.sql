SELECT order_id, customer_id, reason_no, reason, evidence FROM explained_flags
