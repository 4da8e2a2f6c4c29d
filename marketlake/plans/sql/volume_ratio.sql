-- Daily volume over its trailing 5/10/20-row mean, empty days skipped (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, day, total_volume FROM d WHERE close_price IS NOT NULL),
w AS (SELECT *,
        avg(total_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS m5,
        count(total_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
        avg(total_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS m10,
        count(total_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS c10,
        avg(total_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS m20,
        count(total_volume) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS c20
      FROM s)
SELECT symbol, day,
       CASE WHEN c5 = 5 AND m5 <> 0 THEN total_volume / m5 END AS volume_ratio_5,
       CASE WHEN c10 = 10 AND m10 <> 0 THEN total_volume / m10 END AS volume_ratio_10,
       CASE WHEN c20 = 20 AND m20 <> 0 THEN total_volume / m20 END AS volume_ratio_20
FROM w
