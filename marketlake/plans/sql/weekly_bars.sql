-- Gap-filled weekly bars labelled by the closing Sunday (DuckDB dialect).
WITH mb AS ({minute_bars}),
agg AS (
    SELECT symbol, CAST(date_trunc('week', bar_ts) + INTERVAL 6 DAY AS DATE) AS week_end,
           arg_min(open_price, bar_ts) AS open_price, arg_max(close_price, bar_ts) AS close_price,
           max(max_price) AS max_price, min(min_price) AS min_price,
           sum(total_volume) AS total_volume, sum(quote_volume) AS quote_volume,
           sum(trade_count) AS trade_count, avg(price_range) AS price_range,
           avg(volatility_pct) AS volatility_pct
    FROM mb GROUP BY 1, 2
), span AS (
    SELECT symbol, min(week_end) AS lo, max(week_end) AS hi FROM agg GROUP BY 1
), cal AS (
    SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM span
)
SELECT c.symbol, c.week_end, a.open_price, a.close_price, a.max_price, a.min_price,
       CASE WHEN a.week_end IS NULL THEN 0.0 ELSE a.total_volume END AS total_volume,
       CASE WHEN a.week_end IS NULL THEN 0.0 ELSE a.quote_volume END AS quote_volume,
       CAST(CASE WHEN a.week_end IS NULL THEN 0 ELSE a.trade_count END AS BIGINT) AS trade_count,
       a.price_range, a.volatility_pct
FROM cal c LEFT JOIN agg a ON a.symbol = c.symbol AND a.week_end = c.week_end
