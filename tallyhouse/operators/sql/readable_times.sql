-- Every time text in the feeds that has the accepted spelling, with the time it stands for.
SELECT text, try_strptime(regexp_replace(text, ' +', ' '), '%d-%m-%Y %H:%M') AS value
FROM (
    SELECT order_datetime AS text FROM raw_orders
    UNION SELECT payment_datetime FROM raw_payments
    UNION SELECT refund_datetime FROM raw_refunds
)
WHERE regexp_full_match(text, '\d\d?-\d\d?-\d{4} +([01]?\d|2[0-3]):\d\d?')
  AND text NOT LIKE '%-0000 %'
