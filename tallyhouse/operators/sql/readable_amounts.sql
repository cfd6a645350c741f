-- Every amount text in the feeds that has the accepted spelling, with its value to four places.
SELECT text, TRY_CAST(trim(text) AS DECIMAL(18, 4)) AS value
FROM (
    SELECT order_amount AS text FROM raw_orders
    UNION SELECT paid_amount FROM raw_payments
    UNION SELECT refund_amount FROM raw_refunds
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
