-- Gap-filled daily bars with simple and log returns (DuckDB dialect).
WITH mb AS ({minute_bars}),
agg AS (
    SELECT symbol, CAST(bar_ts AS DATE) AS day,
           arg_min(open_price, bar_ts) AS open_price, arg_max(close_price, bar_ts) AS close_price,
           max(max_price) AS max_price, min(min_price) AS min_price,
           sum(total_volume) AS total_volume, sum(quote_volume) AS quote_volume,
           sum(trade_count) AS trade_count, avg(price_range) AS price_range,
           avg(volatility_pct) AS volatility_pct
    FROM mb GROUP BY 1, 2
), span AS (
    SELECT symbol, min(day) AS lo, max(day) AS hi FROM agg GROUP BY 1
), cal AS (
    SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
), filled AS (
    SELECT c.symbol, c.day, a.open_price, a.close_price, a.max_price, a.min_price,
           CASE WHEN a.day IS NULL THEN 0.0 ELSE a.total_volume END AS total_volume,
           CASE WHEN a.day IS NULL THEN 0.0 ELSE a.quote_volume END AS quote_volume,
           CAST(CASE WHEN a.day IS NULL THEN 0 ELSE a.trade_count END AS BIGINT) AS trade_count,
           a.price_range, a.volatility_pct
    FROM cal c LEFT JOIN agg a ON a.symbol = c.symbol AND a.day = c.day
), lagged AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY day) AS prev FROM filled
)
SELECT symbol, day, open_price, close_price, max_price, min_price, total_volume, quote_volume,
       trade_count, price_range, volatility_pct,
       CASE WHEN close_price > 0 AND prev > 0 THEN (close_price / prev - 1) * 100 END AS daily_return,
       CASE WHEN close_price > 0 AND prev > 0 THEN ln(close_price / prev) END AS log_return
FROM lagged
