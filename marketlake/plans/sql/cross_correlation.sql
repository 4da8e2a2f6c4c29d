-- Lagged correlations (-30..30 rows) of four daily variable pairs, guarded (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (SELECT symbol, day, total_volume, volatility_pct, price_range, CAST(trade_count AS DOUBLE) AS trade_count,
             daily_return,
             CASE WHEN close_price <> 0 THEN (max_price - min_price) / close_price * 100 END AS spread_pct FROM d),
p AS (SELECT symbol, day, 'total_volume' AS x, 'volatility_pct' AS y, total_volume AS xv, volatility_pct AS yv FROM v
      UNION ALL SELECT symbol, day, 'price_range', 'trade_count', price_range, trade_count FROM v
      UNION ALL SELECT symbol, day, 'spread_pct', 'total_volume', spread_pct, total_volume FROM v
      UNION ALL SELECT symbol, day, 'daily_return', 'total_volume', daily_return, total_volume FROM v),
q AS (SELECT *, row_number() OVER (PARTITION BY symbol, x, y ORDER BY day) AS pos,
             count(*) OVER (PARTITION BY symbol, x, y) AS n
      FROM p WHERE xv IS NOT NULL AND yv IS NOT NULL),
l AS (SELECT unnest(generate_series(-30, 30)) AS lag),
j AS (SELECT b.symbol, b.x, b.y, l.lag, b.n, a.xv, b.yv
      FROM q b CROSS JOIN l JOIN q a ON a.symbol = b.symbol AND a.x = b.x AND a.y = b.y AND a.pos = b.pos + l.lag
      WHERE b.n > 30)
SELECT symbol, x, y, CAST(lag AS INTEGER) AS lag, CAST(any_value(n) AS BIGINT) AS n,
       CASE WHEN stddev_samp(xv) * stddev_samp(yv) > 0 THEN covar_samp(xv, yv) / (stddev_samp(xv) * stddev_samp(yv)) END AS corr,
       1.96 / sqrt(any_value(n)) AS band
FROM j GROUP BY symbol, x, y, lag
