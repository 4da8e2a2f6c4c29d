-- Mean daily return per symbol, year and month (DuckDB dialect).
WITH d AS ({daily_bars})
SELECT symbol, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       avg(daily_return) AS mean_return, CAST(count(daily_return) AS BIGINT) AS days
FROM d WHERE daily_return IS NOT NULL GROUP BY 1, 2, 3
