SELECT
    (SELECT count(*) FROM clean_orders) AS total_orders,
    (SELECT count(*) FROM clean_payments) AS total_payments,
    (SELECT count(*) FROM clean_refunds) AS total_refunds
