WITH paired AS (
    SELECT
        gateways_used[i] AS gateway_a,
        gateways_used[j] AS gateway_b,
        success_sum - order_amount AS gap,
        if(anomaly_payment_mismatch AND gap > 0, gap, NULL) AS surplus
    FROM detect_anomalies,
        unnest(generate_series(1, len(gateways_used))) AS firsts(i),
        unnest(generate_series(i + 1, len(gateways_used))) AS seconds(j)
    WHERE anomaly_multigateway
)
SELECT
    gateway_a,
    gateway_b,
    count(*) AS order_rows,
    count(surplus) AS overpaid_rows,
    coalesce(sum(surplus), 0) AS overpaid_sum
FROM paired
GROUP BY ALL
