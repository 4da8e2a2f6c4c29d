-- Rolling 7/30/90-row std of daily return times sqrt(365), empty days included (DuckDB dialect).
WITH d AS ({daily_bars}),
w AS (SELECT symbol, day,
        stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
        stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c30,
        stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
        count(daily_return) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS c90
      FROM d)
SELECT symbol, day,
       CASE WHEN c7 = 7 THEN s7 * sqrt(365) END AS volatility_7,
       CASE WHEN c30 = 30 THEN s30 * sqrt(365) END AS volatility_30,
       CASE WHEN c90 = 90 THEN s90 * sqrt(365) END AS volatility_90
FROM w
