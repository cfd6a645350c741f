-- Every raised flag with the report's wording for it.
WITH wording(flag, reason_no, reason, suggested_action) AS (
    VALUES
    ('payment_mismatch', 1, 'Payment mismatch',
        'Verify payment records and reconcile discrepancies'),
    ('over_refund', 2, 'Over-refund', 'Check refund process for errors or fraud'),
    ('late_refund', 3, 'Late refund', 'Ensure refunds are processed within 7 days'),
    ('offhours', 4, 'Off-hours order', 'Verify legitimacy of off-hours transactions'),
    ('weekend', 5, 'Weekend order', 'Check if weekend policy was followed'),
    ('multigateway', 6, 'Multi-gateway success', 'Verify if multiple payments were intended'),
    ('outlier_amount', 7, 'Outlier amount', 'Review unusual transaction amounts'),
    ('invalid_amount', 8, 'Invalid/negative amount',
        'Check data source for incorrect negative amounts')
)
SELECT
    order_row,
    order_id,
    customer_id,
    reason_no,
    reason,
    coalesce(order_amount::VARCHAR, 'null') AS amount_text,
    CASE reason_no
        WHEN 1 THEN 'Order amount: ' || amount_text || ', Successful payments sum: ' || success_sum
        WHEN 2 THEN 'Refund sum: ' || refund_sum || ' exceeds order amount: ' || amount_text
        WHEN 3 THEN 'First refund at ' || first_refund_time
            || ', order placed at ' || order_datetime
        WHEN 4 THEN 'Order placed at ' || order_datetime::TIME
        WHEN 5 THEN 'Order placed on ' || dayname(order_datetime)
        WHEN 6 THEN 'Gateways used: ' || to_json(gateways_used)
        WHEN 7 THEN 'Order amount: ' || amount_text
        WHEN 8 THEN 'Order amount: ' || amount_text || ', Payment sum: ' || success_sum
            || ', Refund sum: ' || refund_sum
    END AS evidence,
    suggested_action
FROM order_flags f
JOIN wording w ON f.flag = 'anomaly_' || w.flag
WHERE raised
