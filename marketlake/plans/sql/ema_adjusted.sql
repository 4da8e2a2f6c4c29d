-- Bias-adjusted EMAs of daily close, spans 5 to 200, by a recursive walk (DuckDB dialect).
WITH RECURSIVE d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price AS c, row_number() OVER (PARTITION BY symbol ORDER BY day) AS rn
      FROM d WHERE close_price IS NOT NULL),
walk(symbol, rn, day, n5, d5, n10, d10, n20, d20, n50, d50, n100, d100, n200, d200) AS (
    SELECT symbol, rn, day, c, 1.0::DOUBLE, c, 1.0::DOUBLE, c, 1.0::DOUBLE, c, 1.0::DOUBLE, c, 1.0::DOUBLE,
           c, 1.0::DOUBLE FROM s WHERE rn = 1
    UNION ALL
    SELECT s.symbol, s.rn, s.day,
           (1 - 2.0 / 6) * w.n5 + s.c, (1 - 2.0 / 6) * w.d5 + 1,
           (1 - 2.0 / 11) * w.n10 + s.c, (1 - 2.0 / 11) * w.d10 + 1,
           (1 - 2.0 / 21) * w.n20 + s.c, (1 - 2.0 / 21) * w.d20 + 1,
           (1 - 2.0 / 51) * w.n50 + s.c, (1 - 2.0 / 51) * w.d50 + 1,
           (1 - 2.0 / 101) * w.n100 + s.c, (1 - 2.0 / 101) * w.d100 + 1,
           (1 - 2.0 / 201) * w.n200 + s.c, (1 - 2.0 / 201) * w.d200 + 1
    FROM walk w JOIN s ON s.symbol = w.symbol AND s.rn = w.rn + 1
)
SELECT symbol, day, n5 / d5 AS ema_5, n10 / d10 AS ema_10, n20 / d20 AS ema_20, n50 / d50 AS ema_50,
       n100 / d100 AS ema_100, n200 / d200 AS ema_200
FROM walk
