-- Pearson matrix of ten daily variables over each symbol's complete days (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (SELECT symbol, day, close_price, total_volume, quote_volume, CAST(trade_count AS DOUBLE) AS trade_count,
             price_range, volatility_pct, daily_return, max_price - min_price AS spread,
             CASE WHEN close_price <> 0 THEN (max_price - min_price) / close_price * 100 END AS spread_pct,
             CASE WHEN count(daily_return) OVER w = 7 THEN stddev_samp(daily_return) OVER w * sqrt(365) END AS volatility_7d
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
c AS (SELECT * FROM v WHERE close_price IS NOT NULL AND total_volume IS NOT NULL AND quote_volume IS NOT NULL
        AND trade_count IS NOT NULL AND price_range IS NOT NULL AND volatility_pct IS NOT NULL
        AND daily_return IS NOT NULL AND spread IS NOT NULL AND spread_pct IS NOT NULL AND volatility_7d IS NOT NULL),
l AS (UNPIVOT c ON close_price, total_volume, quote_volume, trade_count, price_range, volatility_pct,
      daily_return, spread, spread_pct, volatility_7d INTO NAME var VALUE val),
n AS (SELECT symbol, count(*) AS rows FROM c GROUP BY 1)
SELECT a.symbol, a.var AS x, b.var AS y, CAST(any_value(n.rows) AS BIGINT) AS n,
       CASE WHEN a.var = b.var THEN (CASE WHEN stddev_samp(a.val) > 0 THEN 1.0 END)
            WHEN stddev_samp(a.val) > 0 AND stddev_samp(b.val) > 0
            THEN covar_samp(a.val, b.val) / (stddev_samp(a.val) * stddev_samp(b.val)) END AS corr
FROM l a JOIN l b ON a.symbol = b.symbol AND a.day = b.day
JOIN n ON n.symbol = a.symbol
GROUP BY a.symbol, a.var, b.var
