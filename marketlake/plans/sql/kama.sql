-- Kaufman adaptive moving average (10, 2, 30) of daily close by a recursive walk (DuckDB dialect).
WITH RECURSIVE d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price, row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS t,
             abs(close_price - lag(close_price, 10) OVER (PARTITION BY symbol ORDER BY day)) AS move,
             abs(close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY day)) AS step
      FROM d WHERE close_price IS NOT NULL),
e AS (SELECT *, sum(step) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS noise
      FROM s),
r AS (SELECT symbol, day, close_price, t,
             CASE WHEN t < 10 THEN NULL WHEN noise = 0 THEN 0.0 ELSE move / noise END AS er FROM e),
walk(symbol, t, day, close_price, er, kama) AS (
    SELECT symbol, t, day, close_price, er, close_price FROM r WHERE t = 0
    UNION ALL
    SELECT r.symbol, r.t, r.day, r.close_price, r.er,
           CASE WHEN r.t < 10 THEN r.close_price
                ELSE w.kama + pow(r.er * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) * (r.close_price - w.kama) END
    FROM walk w JOIN r ON r.symbol = w.symbol AND r.t = w.t + 1
)
SELECT symbol, day, close_price, er, kama FROM walk
