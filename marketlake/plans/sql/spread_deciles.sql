-- Ten quantile bins of relative spread (ties together) with mean spread and volume (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, total_volume,
             CASE WHEN close_price <> 0 THEN (max_price - min_price) / close_price * 100 END AS spread_pct FROM d),
v AS (SELECT * FROM s WHERE spread_pct IS NOT NULL),
e AS (SELECT symbol, quantile_cont(spread_pct, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM v GROUP BY 1),
b AS (SELECT v.*, CAST(len(list_filter(e.edges, lambda x: x < v.spread_pct)) AS INTEGER) AS bin
      FROM v JOIN e USING (symbol))
SELECT symbol, bin, CAST(count(*) AS BIGINT) AS days, avg(spread_pct) AS mean_spread_pct,
       avg(total_volume) AS mean_volume
FROM b GROUP BY 1, 2
