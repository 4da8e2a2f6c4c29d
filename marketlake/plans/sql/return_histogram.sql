-- 50-bin equal-width histograms of daily simple and log returns, empty bins kept (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (SELECT symbol, 'daily_return' AS measure, daily_return AS x FROM d WHERE daily_return IS NOT NULL
      UNION ALL SELECT symbol, 'log_return', log_return FROM d WHERE log_return IS NOT NULL),
st AS (SELECT symbol, measure, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w,
              CASE WHEN max(x) > min(x) THEN 50 ELSE 1 END AS nb FROM v GROUP BY 1, 2),
b AS (SELECT v.symbol, v.measure,
             CASE WHEN st.w > 0 THEN least(CAST(floor((x - st.lo) / st.w) AS BIGINT) + 1, 50) ELSE 1 END AS bin
      FROM v JOIN st USING (symbol, measure)),
cnt AS (SELECT symbol, measure, bin, count(*) AS c FROM b GROUP BY 1, 2, 3),
grid AS (SELECT symbol, measure, lo, w, unnest(generate_series(1, nb)) AS bin FROM st)
SELECT g.symbol, g.measure, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS lower,
       g.lo + g.bin * g.w AS upper, CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN cnt c ON c.symbol = g.symbol AND c.measure = g.measure AND c.bin = g.bin
