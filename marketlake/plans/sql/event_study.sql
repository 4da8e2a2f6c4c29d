-- Mean daily return by offset within 30 days of events fully inside a symbol's history (DuckDB dialect).
WITH d AS ({daily_bars}),
ev AS (SELECT DISTINCT event_date FROM event_dates),
span AS (SELECT symbol, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
used AS (SELECT s.symbol, ev.event_date FROM span s, ev
         WHERE ev.event_date - INTERVAL 30 DAY >= s.lo AND ev.event_date + INTERVAL 30 DAY <= s.hi),
hits AS (SELECT u.symbol, u.event_date, o.off AS "offset", d.daily_return
         FROM used u CROSS JOIN (SELECT unnest(generate_series(-30, 30)) AS off) o
         JOIN d ON d.symbol = u.symbol AND d.day = CAST(u.event_date + o.off * INTERVAL 1 DAY AS DATE)),
agg AS (SELECT symbol, "offset", CAST(count(DISTINCT event_date) AS BIGINT) AS events,
               avg(daily_return) AS mean_return FROM hits GROUP BY 1, 2),
cum AS (SELECT *, exp(sum(ln(1 + coalesce(mean_return, 0) / 100)) OVER (PARTITION BY symbol ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS c FROM agg)
SELECT symbol, CAST("offset" AS INTEGER) AS "offset", events, mean_return,
       CASE WHEN mean_return IS NOT NULL THEN c END AS cumulative
FROM cum
