-- MACD 12/26/9 of daily close by a recursive walk over each symbol's closes (DuckDB dialect).
WITH RECURSIVE d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price, row_number() OVER (PARTITION BY symbol ORDER BY day) AS rn
      FROM d WHERE close_price IS NOT NULL),
walk(symbol, rn, day, close_price, e12, e26, sig) AS (
    SELECT symbol, rn, day, close_price, close_price, close_price, 0.0::DOUBLE FROM s WHERE rn = 1
    UNION ALL
    SELECT s.symbol, s.rn, s.day, s.close_price,
           2.0 / 13 * s.close_price + (1 - 2.0 / 13) * w.e12,
           2.0 / 27 * s.close_price + (1 - 2.0 / 27) * w.e26,
           2.0 / 10 * ((2.0 / 13 * s.close_price + (1 - 2.0 / 13) * w.e12)
                       - (2.0 / 27 * s.close_price + (1 - 2.0 / 27) * w.e26)) + (1 - 2.0 / 10) * w.sig
    FROM walk w JOIN s ON s.symbol = w.symbol AND s.rn = w.rn + 1
)
SELECT symbol, day, close_price, e12 - e26 AS macd, sig AS macd_signal, e12 - e26 - sig AS macd_hist FROM walk
