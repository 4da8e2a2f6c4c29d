-- Annualised (sqrt 365) std of daily return per weekday with two or more returns (DuckDB dialect).
WITH d AS ({daily_bars})
SELECT symbol, CAST((isodow(day) - 1) AS INTEGER) AS weekday, stddev_samp(daily_return) * sqrt(365) AS volatility
FROM d WHERE daily_return IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
