-- Minute bars of 2022-Q1, both ends inclusive, with the study columns (DuckDB dialect).
WITH mb AS ({minute_bars})
SELECT symbol, bar_ts, open_price, max_price, min_price, close_price, total_volume, trade_count
FROM mb
WHERE bar_ts >= TIMESTAMP '2022-01-01 00:00:00' AND bar_ts <= TIMESTAMP '2022-03-31 23:59:59'
ORDER BY symbol, bar_ts
