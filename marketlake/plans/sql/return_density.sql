-- Gaussian kernel density of daily returns on a 200-point grid, Scott bandwidth (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (SELECT symbol, 'daily_return' AS measure, daily_return AS x FROM d WHERE daily_return IS NOT NULL
      UNION ALL SELECT symbol, 'log_return', log_return FROM d WHERE log_return IS NOT NULL),
st AS (SELECT symbol, measure, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi
       FROM v GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT symbol, measure, n, s * pow(n, -0.2) AS h, j, lo + j * (hi - lo) / 199 AS gx
      FROM st, (SELECT unnest(generate_series(0, 199)) AS j) jj)
SELECT g.symbol, g.measure, CAST(g.j AS INTEGER) AS j, g.gx AS x,
       sum(exp(-0.5 * pow((g.gx - v.x) / g.h, 2))) / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.symbol = g.symbol AND v.measure = g.measure
GROUP BY g.symbol, g.measure, g.j, g.gx
