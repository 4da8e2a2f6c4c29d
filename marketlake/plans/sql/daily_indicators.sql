-- Full daily technical feature table: the single-indicator statements joined per day (DuckDB dialect).
WITH r AS ({rsi}), m AS ({macd}), e AS ({ema_adjusted}), k AS ({kama}), v AS ({volume_ratio}),
o AS ({obv}), c AS ({calendar_features}), a AS ({adx})
SELECT r.symbol, r.day, r.close_price, r.rsi, m.macd, m.macd_signal, m.macd_hist,
       e.ema_5, e.ema_10, e.ema_20, e.ema_50, e.ema_100, e.ema_200, k.kama,
       v.volume_ratio_5, v.volume_ratio_10, v.volume_ratio_20, o.obv,
       c.day_of_week, c.month, c.quarter, c.day_sin, c.day_cos, c.month_sin, c.month_cos,
       a.adx, a.plus_di, a.minus_di
FROM r JOIN m USING (symbol, day) JOIN e USING (symbol, day) JOIN k USING (symbol, day)
JOIN v USING (symbol, day) JOIN o USING (symbol, day) JOIN c USING (symbol, day) JOIN a USING (symbol, day)
