-- Rolling 30/90/180-row correlation of volume and intraday volatility, guarded (DuckDB dialect).
WITH d AS ({daily_bars}),
p AS (SELECT symbol, day,
        CASE WHEN total_volume IS NOT NULL AND volatility_pct IS NOT NULL THEN total_volume END AS x,
        CASE WHEN total_volume IS NOT NULL AND volatility_pct IS NOT NULL THEN volatility_pct END AS y FROM d),
w AS (SELECT symbol, day,
        count(x) OVER w30 AS n30, covar_samp(x, y) OVER w30 AS c30, stddev_samp(x) OVER w30 * stddev_samp(y) OVER w30 AS s30,
        count(x) OVER w90 AS n90, covar_samp(x, y) OVER w90 AS c90, stddev_samp(x) OVER w90 * stddev_samp(y) OVER w90 AS s90,
        count(x) OVER w180 AS n180, covar_samp(x, y) OVER w180 AS c180, stddev_samp(x) OVER w180 * stddev_samp(y) OVER w180 AS s180
      FROM p
      WINDOW w30 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
             w90 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
             w180 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 179 PRECEDING AND CURRENT ROW))
SELECT symbol, day,
       CASE WHEN n30 = 30 AND s30 > 0 THEN c30 / s30 END AS corr_30,
       CASE WHEN n90 = 90 AND s90 > 0 THEN c90 / s90 END AS corr_90,
       CASE WHEN n180 = 180 AND s180 > 0 THEN c180 / s180 END AS corr_180
FROM w
