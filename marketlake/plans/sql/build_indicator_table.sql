-- Minute indicator table: time features, close lags, SMA/Bollinger 50, RSI 70, EMA 50,
-- MACD 60/130/45 and 420/1800-row volatilities per symbol (DuckDB dialect).
WITH RECURSIVE mb AS ({minute_bars}),
s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS rn FROM mb),
walk(symbol, rn, bar_ts, e50, e60, e130, sig) AS (
    SELECT symbol, rn, bar_ts, close_price, close_price, close_price, 0.0::DOUBLE FROM s WHERE rn = 1
    UNION ALL
    SELECT s.symbol, s.rn, s.bar_ts,
           2.0 / 51 * s.close_price + (1 - 2.0 / 51) * w.e50,
           2.0 / 61 * s.close_price + (1 - 2.0 / 61) * w.e60,
           2.0 / 131 * s.close_price + (1 - 2.0 / 131) * w.e130,
           2.0 / 46 * ((2.0 / 61 * s.close_price + (1 - 2.0 / 61) * w.e60)
                       - (2.0 / 131 * s.close_price + (1 - 2.0 / 131) * w.e130)) + (1 - 2.0 / 46) * w.sig
    FROM walk w JOIN s ON s.symbol = w.symbol AND s.rn = w.rn + 1
),
win AS (
    SELECT *,
           coalesce(close_price - lag(close_price) OVER w, 0) AS dlt,
           CASE WHEN count(close_price) OVER w50 = 50 THEN avg(close_price) OVER w50 END AS sma,
           CASE WHEN count(close_price) OVER w50 = 50 THEN stddev_samp(close_price) OVER w50 END AS sd50,
           CASE WHEN count(close_price) OVER w420 = 420 THEN stddev_samp(close_price) OVER w420 END AS v7,
           CASE WHEN count(close_price) OVER w1800 = 1800 THEN stddev_samp(close_price) OVER w1800 END AS v30
    FROM s
    WINDOW w AS (PARTITION BY symbol ORDER BY rn),
           w50 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
           w420 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 419 PRECEDING AND CURRENT ROW),
           w1800 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1799 PRECEDING AND CURRENT ROW)
),
rs AS (
    SELECT *,
           CASE WHEN count(*) OVER w70 = 70 THEN avg(greatest(dlt, 0)) OVER w70 END AS g,
           CASE WHEN count(*) OVER w70 = 70 THEN avg(greatest(-dlt, 0)) OVER w70 END AS l
    FROM win WINDOW w70 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 69 PRECEDING AND CURRENT ROW)
)
SELECT r.symbol, r.bar_ts, r.open_price, r.max_price, r.min_price, r.close_price, r.total_volume,
       r.quote_volume, r.trade_count, r.price_range, r.volatility_pct,
       CAST(hour(r.bar_ts) AS INTEGER) AS hour, CAST(dayofweek(r.bar_ts) AS INTEGER) AS day_of_week,
       CAST(month(r.bar_ts) AS INTEGER) AS month,
       lag(r.close_price, 1) OVER w AS close_price_lag_1, lag(r.close_price, 2) OVER w AS close_price_lag_2,
       lag(r.close_price, 3) OVER w AS close_price_lag_3, lag(r.close_price, 4) OVER w AS close_price_lag_4,
       lag(r.close_price, 5) OVER w AS close_price_lag_5,
       r.sma AS sma_50, k.e50 AS ema_50, r.sma AS bb_middle, r.sma + 2 * r.sd50 AS bb_upper,
       r.sma - 2 * r.sd50 AS bb_lower,
       CASE WHEN r.g + r.l > 0 THEN 100 * r.g / (r.g + r.l) END AS rsi,
       k.e60 - k.e130 AS macd, k.sig AS macd_signal, k.e60 - k.e130 - k.sig AS macd_histogram,
       r.v7 AS volatility_7h, r.v30 AS volatility_30h
FROM rs r JOIN walk k ON k.symbol = r.symbol AND k.rn = r.rn
WINDOW w AS (PARTITION BY r.symbol ORDER BY r.rn)
