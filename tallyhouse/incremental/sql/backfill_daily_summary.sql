SELECT *, true AS restated FROM daily_summary WHERE date BETWEEN '2025-06-15' AND '2025-07-15'
UNION ALL
SELECT *, false FROM half_year_daily_summary WHERE date NOT BETWEEN '2025-06-15' AND '2025-07-15'
