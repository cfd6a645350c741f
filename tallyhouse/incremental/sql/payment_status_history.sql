WITH seen AS (
    SELECT payment_id, exported_at, max(payment_status) AS payment_status
    FROM clean_payments
    GROUP BY ALL
), starts AS (
    SELECT *
    FROM seen
    WINDOW w AS (PARTITION BY payment_id ORDER BY exported_at)
    QUALIFY row_number() OVER w = 1 OR lag(payment_status) OVER w IS DISTINCT FROM payment_status
)
SELECT
    payment_id,
    (row_number() OVER w)::INT AS period_no,
    payment_status,
    exported_at AS valid_from,
    lead(exported_at) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY payment_id ORDER BY exported_at)
