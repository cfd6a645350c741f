-- Rounding to even: add half a step and cut, but one step less for a tie above an even multiple.
WITH units AS (
    SELECT
        places,
        (10 ** (4 - places))::BIGINT AS step,
        list_transform(
            [(order_amount::DECIMAL(28, 4) * 10000)::HUGEINT, (success_sum * 10000)::HUGEINT],
            lambda u: sign(u)
                * ((abs(u) + step // 2) // step - (abs(u) % (2 * step) = step // 2)::INT)
        ) AS sides
    FROM order_view, range(4) AS tried(places)
)
SELECT
    'anomaly_payment_mismatch' AS flag,
    t::DECIMAL(4, 1) AS threshold,
    (SELECT count(*) FROM units WHERE places = t AND sides[1] IS DISTINCT FROM sides[2])
        AS flagged_rows
FROM range(4) AS tried(t)
UNION ALL
SELECT 'anomaly_late_refund', t::DECIMAL(4, 1), (
    SELECT count(*) FROM order_view
    WHERE date_diff('minute', order_datetime, first_refund_time) // 1440 > t
)
FROM unnest([3, 7, 14, 30]) AS tried(t)
UNION ALL
SELECT 'anomaly_outlier_amount', t::DECIMAL(4, 1), (
    SELECT count(*) FROM order_view
    WHERE order_amount NOT BETWEEN q1 - t * (q3 - q1) AND q3 + t * (q3 - q1)
)
FROM amount_quartiles, unnest([1.0, 1.5, 2.0, 3.0]) AS tried(t)
