SELECT DISTINCT * FROM parsed_refunds WHERE refund_id IS NOT NULL AND order_id IS NOT NULL
