-- One-sided power spectrum of mean-removed daily returns by direct Fourier sums (DuckDB dialect).
WITH d AS ({daily_bars}),
r AS (SELECT symbol, daily_return AS x, row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS t
      FROM d WHERE daily_return IS NOT NULL),
s AS (SELECT symbol, count(*) AS n, avg(x) AS mu FROM r GROUP BY 1 HAVING count(*) >= 4),
k AS (SELECT symbol, n, unnest(generate_series(1, n // 2)) AS k FROM s),
f AS (SELECT k.symbol, k.k, k.n,
             sum((r.x - s.mu) * cos(2 * pi() * k.k * r.t / k.n)) AS re,
             sum((r.x - s.mu) * sin(2 * pi() * k.k * r.t / k.n)) AS im
      FROM k JOIN r ON r.symbol = k.symbol JOIN s ON s.symbol = k.symbol GROUP BY 1, 2, 3)
SELECT symbol, CAST(k AS INTEGER) AS k, k / n AS frequency, n / k AS period,
       CASE WHEN 2 * k = n THEN 1 ELSE 2 END * (re * re + im * im) / n AS power
FROM f
