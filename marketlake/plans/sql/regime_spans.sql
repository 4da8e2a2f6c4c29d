-- Runs of consecutive rows in one market regime (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price FROM d WHERE close_price IS NOT NULL),
m AS (SELECT symbol, day,
        CASE WHEN count(*) OVER w50 = 50 THEN avg(close_price) OVER w50 END AS f,
        CASE WHEN count(*) OVER w200 = 200 THEN avg(close_price) OVER w200 END AS sl
      FROM s WINDOW w50 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
                    w200 AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)),
r AS (SELECT symbol, day, CASE WHEN f > sl THEN 'bullish' WHEN f < sl THEN 'bearish' ELSE 'neutral' END AS regime FROM m),
c AS (SELECT *, CASE WHEN lag(regime) OVER (PARTITION BY symbol ORDER BY day) IS DISTINCT FROM regime THEN 1 ELSE 0 END AS chg FROM r),
g AS (SELECT *, sum(chg) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no FROM c)
SELECT symbol, CAST(span_no AS INTEGER) AS span_no, any_value(regime) AS regime, min(day) AS start_day,
       max(day) AS end_day, CAST(count(*) AS BIGINT) AS rows
FROM g GROUP BY symbol, span_no
