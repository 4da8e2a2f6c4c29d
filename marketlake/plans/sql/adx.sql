-- True range, ATR, directional indicators and ADX over 14 rows with simple means (DuckDB dialect).
WITH d AS ({daily_bars}),
s AS (SELECT symbol, day, max_price AS h, min_price AS l, close_price AS c,
             lag(max_price) OVER w AS ph, lag(min_price) OVER w AS pl, lag(close_price) OVER w AS pc
      FROM d WHERE close_price IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY day)),
m AS (SELECT symbol, day,
             CASE WHEN pc IS NULL THEN h - l ELSE greatest(h - l, abs(h - pc), abs(l - pc)) END AS tr,
             CASE WHEN ph IS NOT NULL THEN greatest(h - ph, 0) END AS pdm,
             CASE WHEN pl IS NOT NULL THEN greatest(pl - l, 0) END AS mdm
      FROM s),
a AS (SELECT *,
             CASE WHEN count(tr) OVER w = 14 THEN avg(tr) OVER w END AS atr,
             CASE WHEN count(pdm) OVER w = 14 THEN avg(pdm) OVER w END AS apdm,
             CASE WHEN count(mdm) OVER w = 14 THEN avg(mdm) OVER w END AS amdm
      FROM m WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
di AS (SELECT *, CASE WHEN atr <> 0 THEN 100 * apdm / atr END AS plus_di,
                 CASE WHEN atr <> 0 THEN 100 * amdm / atr END AS minus_di FROM a),
x AS (SELECT *, CASE WHEN plus_di + minus_di <> 0 THEN 100 * abs(plus_di - minus_di) / (plus_di + minus_di) END AS dx
      FROM di)
SELECT symbol, day, tr, atr, plus_di, minus_di, dx,
       CASE WHEN count(dx) OVER w = 14 THEN avg(dx) OVER w END AS adx
FROM x WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
