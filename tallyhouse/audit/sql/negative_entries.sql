SELECT *, sum(amount) OVER (PARTITION BY kind, order_id) AS order_total, order_total >= 0 AS masked
FROM money_entries
QUALIFY amount < 0
