-- Mean and sample std of daily return per calendar month, years pooled (DuckDB dialect).
WITH d AS ({daily_bars})
SELECT symbol, CAST(month(day) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS n,
       avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return
FROM d WHERE daily_return IS NOT NULL GROUP BY 1, 2
