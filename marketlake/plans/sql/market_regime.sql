-- Bullish / bearish / neutral by the 50- against the 200-row SMA of close (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price FROM d WHERE close_price IS NOT NULL),
m AS (SELECT symbol, day,
        CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
             THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
        CASE WHEN count(*) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
             THEN avg(close_price) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200
      FROM s)
SELECT symbol, day, sma_50, sma_200,
       CASE WHEN sma_50 > sma_200 THEN 'bullish' WHEN sma_50 < sma_200 THEN 'bearish' ELSE 'neutral' END AS regime
FROM m
