WITH flags AS (
    SELECT flag
    FROM (
        UNPIVOT (SELECT count(COLUMNS('^anomaly_')) FROM detect_anomalies)
        ON * INTO NAME flag VALUE n
    )
), counts AS (
    SELECT
        a.flag AS flag_a,
        b.flag AS flag_b,
        count(*) AS n,
        count(*) FILTER (a.raised) AS n_a,
        count(*) FILTER (b.raised) AS n_b,
        count(*) FILTER (a.raised AND b.raised) AS n_both
    FROM order_flags a
    JOIN order_flags b USING (order_row)
    GROUP BY ALL
)
SELECT
    a.flag AS flag_a,
    b.flag AS flag_b,
    coalesce(n_a, 0) AS rows_a,
    coalesce(n_b, 0) AS rows_b,
    coalesce(n_both, 0) AS both_rows,
    n_both / nullif(n_a + n_b - n_both, 0) AS jaccard,
    n_both * n / nullif(n_a * n_b, 0) AS lift
FROM flags a
JOIN flags b ON a.flag < b.flag
LEFT JOIN counts ON flag_a = a.flag AND flag_b = b.flag
