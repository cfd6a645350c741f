WITH cash AS (
    SELECT
        event_time::DATE AS date,
        sum(amount) FILTER (kind = 'payments') AS paid,
        sum(amount) FILTER (kind = 'refunds') AS refunded
    FROM money_entries
    WHERE event_time IS NOT NULL
    GROUP BY 1
), days AS (
    SELECT
        date,
        coalesce(paid, 0) AS cash_in,
        coalesce(refunded, 0) AS cash_out,
        cash_in - cash_out AS net_cash,
        coalesce(net_revenue, 0) AS net_revenue
    FROM cash
    FULL JOIN daily_summary USING (date)
)
SELECT *, sum(net_cash - net_revenue) OVER (ORDER BY date) AS cumulative_difference FROM days
