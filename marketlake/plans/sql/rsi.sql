-- 14-row RSI of daily close with simple means, empty days skipped (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price FROM d WHERE close_price IS NOT NULL),
m AS (SELECT *, coalesce(close_price - lag(close_price) OVER w, 0) AS dlt FROM s
      WINDOW w AS (PARTITION BY symbol ORDER BY day)),
g AS (SELECT *, avg(greatest(dlt, 0)) OVER w AS gain, avg(greatest(-dlt, 0)) OVER w AS loss,
             count(*) OVER w AS cnt FROM m
      WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, day, close_price,
       CASE WHEN cnt = 14 AND gain + loss > 0 THEN 100 * gain / (gain + loss) END AS rsi
FROM g
