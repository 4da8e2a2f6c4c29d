-- Least-squares lines per volatility condition for three daily variable pairs (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (SELECT symbol, day, total_volume, volatility_pct, price_range, CAST(trade_count AS DOUBLE) AS trade_count,
             CASE WHEN close_price <> 0 THEN (max_price - min_price) / close_price * 100 END AS spread_pct,
             CASE WHEN count(daily_return) OVER w = 7 THEN stddev_samp(daily_return) OVER w * sqrt(365) END AS vol7
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
q AS (SELECT symbol, quantile_cont(vol7, 0.25) AS q25, quantile_cont(vol7, 0.75) AS q75 FROM v GROUP BY 1),
c AS (SELECT v.*, CASE WHEN vol7 > q75 THEN 'high' WHEN vol7 < q25 THEN 'low' ELSE 'normal' END AS condition
      FROM v LEFT JOIN q USING (symbol)),
p AS (SELECT symbol, condition, 'total_volume' AS x, 'volatility_pct' AS y, total_volume AS xv, volatility_pct AS yv FROM c
      UNION ALL SELECT symbol, condition, 'price_range', 'trade_count', price_range, trade_count FROM c
      UNION ALL SELECT symbol, condition, 'spread_pct', 'total_volume', spread_pct, total_volume FROM c),
g AS (SELECT symbol, condition, x, y, count(*) AS n, var_pop(xv) AS vx, covar_pop(xv, yv) AS cxy,
             avg(xv) AS mx, avg(yv) AS my
      FROM p WHERE xv IS NOT NULL AND yv IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) > 2)
SELECT symbol, condition, x, y, CAST(n AS BIGINT) AS n, CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       my - (CASE WHEN vx > 0 THEN cxy / vx END) * mx AS intercept
FROM g
