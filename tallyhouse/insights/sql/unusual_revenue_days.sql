WITH series AS (
    SELECT day::DATE AS date, coalesce(net_revenue, 0) AS net_revenue
    FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) AS days(day)
    LEFT JOIN daily_summary ON date = day
), running AS (
    SELECT
        *,
        sum(net_revenue) OVER (ORDER BY date ROWS 6 PRECEDING) AS week_sum,
        sum(net_revenue) OVER (ORDER BY date) AS year_to_date,
        list_sort(
            list(net_revenue::DECIMAL(24, 4))
                OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
        ) AS a,
        if(len(a) = 28, a[7] + 0.75 * (a[8] - a[7]), NULL) AS q1,
        if(len(a) = 28, a[21] + 0.25 * (a[22] - a[21]), NULL) AS q3
    FROM series
)
SELECT
    * EXCLUDE (a, q1, q3),
    (q1 - 1.5 * (q3 - q1))::DECIMAL(28, 7) AS lower_fence,
    (q3 + 1.5 * (q3 - q1))::DECIMAL(28, 7) AS upper_fence,
    coalesce(net_revenue::DECIMAL(28, 7) NOT BETWEEN lower_fence AND upper_fence, false) AS unusual
FROM running
