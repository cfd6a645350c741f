WITH lines AS (
    SELECT
        order_id,
        event_time AS entry_time,
        coalesce(sum(amount) FILTER (kind = 'payments'), 0) AS paid,
        coalesce(sum(amount) FILTER (kind = 'refunds'), 0) AS refunded
    FROM money_entries
    WHERE event_time IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), balances AS (
    SELECT *, sum(paid - refunded) OVER (PARTITION BY order_id ORDER BY entry_time) AS balance
    FROM lines
)
SELECT
    order_id, entry_time, row_number() OVER w AS entry_no, paid, refunded, balance,
    min(balance) OVER w AS lowest_balance
FROM balances
WINDOW w AS (PARTITION BY order_id ORDER BY entry_time)
