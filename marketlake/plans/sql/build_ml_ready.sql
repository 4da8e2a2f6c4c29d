-- Model-ready rows: complete indicator rows with eleven columns z-scored per symbol (DuckDB dialect).
WITH t AS ({build_indicator_table}),
c AS (SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL),
st AS (SELECT symbol,
           avg(close_price) AS m_close_price, CASE WHEN stddev_pop(close_price) = 0 THEN 1 ELSE stddev_pop(close_price) END AS s_close_price,
           avg(sma_50) AS m_sma_50, CASE WHEN stddev_pop(sma_50) = 0 THEN 1 ELSE stddev_pop(sma_50) END AS s_sma_50,
           avg(ema_50) AS m_ema_50, CASE WHEN stddev_pop(ema_50) = 0 THEN 1 ELSE stddev_pop(ema_50) END AS s_ema_50,
           avg(bb_upper) AS m_bb_upper, CASE WHEN stddev_pop(bb_upper) = 0 THEN 1 ELSE stddev_pop(bb_upper) END AS s_bb_upper,
           avg(bb_middle) AS m_bb_middle, CASE WHEN stddev_pop(bb_middle) = 0 THEN 1 ELSE stddev_pop(bb_middle) END AS s_bb_middle,
           avg(bb_lower) AS m_bb_lower, CASE WHEN stddev_pop(bb_lower) = 0 THEN 1 ELSE stddev_pop(bb_lower) END AS s_bb_lower,
           avg(rsi) AS m_rsi, CASE WHEN stddev_pop(rsi) = 0 THEN 1 ELSE stddev_pop(rsi) END AS s_rsi,
           avg(macd) AS m_macd, CASE WHEN stddev_pop(macd) = 0 THEN 1 ELSE stddev_pop(macd) END AS s_macd,
           avg(macd_signal) AS m_macd_signal, CASE WHEN stddev_pop(macd_signal) = 0 THEN 1 ELSE stddev_pop(macd_signal) END AS s_macd_signal,
           avg(volatility_7h) AS m_volatility_7h, CASE WHEN stddev_pop(volatility_7h) = 0 THEN 1 ELSE stddev_pop(volatility_7h) END AS s_volatility_7h,
           avg(volatility_30h) AS m_volatility_30h, CASE WHEN stddev_pop(volatility_30h) = 0 THEN 1 ELSE stddev_pop(volatility_30h) END AS s_volatility_30h
       FROM c GROUP BY symbol)
SELECT c.symbol,
       c.bar_ts,
       c.open_price,
       c.max_price,
       c.min_price,
       (c.close_price - st.m_close_price) / st.s_close_price AS close_price,
       c.total_volume,
       c.quote_volume,
       c.trade_count,
       c.price_range,
       c.volatility_pct,
       c.hour,
       c.day_of_week,
       c.month,
       c.close_price_lag_1,
       c.close_price_lag_2,
       c.close_price_lag_3,
       c.close_price_lag_4,
       c.close_price_lag_5,
       (c.sma_50 - st.m_sma_50) / st.s_sma_50 AS sma_50,
       (c.ema_50 - st.m_ema_50) / st.s_ema_50 AS ema_50,
       (c.bb_middle - st.m_bb_middle) / st.s_bb_middle AS bb_middle,
       (c.bb_upper - st.m_bb_upper) / st.s_bb_upper AS bb_upper,
       (c.bb_lower - st.m_bb_lower) / st.s_bb_lower AS bb_lower,
       (c.rsi - st.m_rsi) / st.s_rsi AS rsi,
       (c.macd - st.m_macd) / st.s_macd AS macd,
       (c.macd_signal - st.m_macd_signal) / st.s_macd_signal AS macd_signal,
       c.macd_histogram,
       (c.volatility_7h - st.m_volatility_7h) / st.s_volatility_7h AS volatility_7h,
       (c.volatility_30h - st.m_volatility_30h) / st.s_volatility_30h AS volatility_30h
FROM c JOIN st ON st.symbol = c.symbol
