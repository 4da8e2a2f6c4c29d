-- Moments, exact quartiles and Jarque-Bera of daily simple and log returns (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (
    SELECT symbol, 'daily_return' AS measure, daily_return AS x FROM d WHERE daily_return IS NOT NULL
    UNION ALL
    SELECT symbol, 'log_return', log_return FROM d WHERE log_return IS NOT NULL
), m AS (
    SELECT symbol, measure, avg(x) AS mu FROM v GROUP BY 1, 2
), s AS (
    SELECT v.symbol, v.measure, CAST(count(*) AS BIGINT) AS n, avg(x) AS mean, stddev_samp(x) AS std,
           min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q75, max(x) AS max,
           avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
    FROM v JOIN m USING (symbol, measure) GROUP BY 1, 2
), k AS (
    SELECT *, CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skew,
              CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurt FROM s
)
SELECT symbol, measure, n, mean, std, min, q25, median, q75, max, skew, kurt,
       n / 6.0 * (skew * skew + kurt * kurt / 4) AS jb,
       exp(-(n / 6.0 * (skew * skew + kurt * kurt / 4)) / 2) AS jb_p
FROM k
