SELECT * FROM join_payments WHERE len(gateways_used) > 1
