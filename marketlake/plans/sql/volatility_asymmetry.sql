-- Mean next absolute return after up and after down days, annualised with sqrt 252 (DuckDB dialect).
WITH d AS ({daily_bars}),
r AS (SELECT symbol, day, daily_return / 100 AS r FROM d WHERE daily_return IS NOT NULL),
nx AS (SELECT symbol, r, abs(lead(r) OVER (PARTITION BY symbol ORDER BY day)) AS nxt FROM r)
SELECT symbol,
       avg(CASE WHEN r > 0 AND nxt IS NOT NULL THEN nxt END) * sqrt(252) * 100 AS after_up,
       avg(CASE WHEN r < 0 AND nxt IS NOT NULL THEN nxt END) * sqrt(252) * 100 AS after_down,
       CAST(count(CASE WHEN r > 0 AND nxt IS NOT NULL THEN 1 END) AS BIGINT) AS up_days,
       CAST(count(CASE WHEN r < 0 AND nxt IS NOT NULL THEN 1 END) AS BIGINT) AS down_days
FROM nx GROUP BY 1
