-- High / normal / low day labels by the quartiles of 7-row annualised volatility (DuckDB dialect).
WITH d AS ({daily_bars}),
v AS (SELECT symbol, day,
        CASE WHEN count(daily_return) OVER w = 7 THEN stddev_samp(daily_return) OVER w * sqrt(365) END AS volatility_7d
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
q AS (SELECT symbol, quantile_cont(volatility_7d, 0.25) AS q25, quantile_cont(volatility_7d, 0.75) AS q75
      FROM v GROUP BY 1)
SELECT v.symbol, v.day, v.volatility_7d,
       CASE WHEN v.volatility_7d > q.q75 THEN 'high' WHEN v.volatility_7d < q.q25 THEN 'low' ELSE 'normal' END AS condition
FROM v LEFT JOIN q USING (symbol)
