-- On-balance volume from the second row and its ratio to the symbol's maximum (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, day, close_price, total_volume FROM d WHERE close_price IS NOT NULL),
st AS (SELECT *, total_volume * sign(close_price - lag(close_price) OVER w) AS step,
              row_number() OVER w AS rn FROM s WINDOW w AS (PARTITION BY symbol ORDER BY day)),
o AS (SELECT symbol, day,
             CASE WHEN rn > 1 THEN sum(coalesce(step, 0)) OVER (PARTITION BY symbol ORDER BY day
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS obv FROM st),
mx AS (SELECT *, max(obv) OVER (PARTITION BY symbol) AS top FROM o)
SELECT symbol, day, obv, CASE WHEN top <> 0 THEN obv / top END AS obv_to_max FROM mx
