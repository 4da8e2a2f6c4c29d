-- Minute bars of trade files, the older loader and the live feed; each minute whole from the first that has it (DuckDB dialect).
WITH files AS ({minute_bars}),
stored AS (
    SELECT DISTINCT ON (symbol, timestamp_min) symbol, make_timestamp(timestamp_min * 60000000) AS bar_ts, open_price,
           max_price, min_price, close_price, total_volume, quote_volume, trade_count
    FROM stored_bars ORDER BY symbol, timestamp_min
), feed AS ({parse_feed_messages}),
live AS (
    SELECT symbol, date_trunc('minute', trade_ts) AS bar_ts, arg_min(price, (trade_ts, msg_id, pos)) AS open_price,
           max(price) AS max_price, min(price) AS min_price, arg_max(price, (trade_ts, msg_id, pos)) AS close_price,
           sum(volume) AS total_volume, sum(price * volume) AS quote_volume, count(*) AS trade_count
    FROM feed WHERE trade_ts IS NOT NULL GROUP BY 1, 2
), every AS (
    SELECT *, 1 AS place, 'files' AS source FROM (SELECT * EXCLUDE (price_range, volatility_pct) FROM files)
    UNION ALL SELECT *, 2, 'stored' FROM stored
    UNION ALL SELECT *, 3, 'live' FROM live
)
SELECT DISTINCT ON (symbol, bar_ts) * EXCLUDE (place, source), max_price - min_price AS price_range,
       (max_price - min_price) / NULLIF(min_price, 0) * 100 AS volatility_pct, source
FROM every ORDER BY symbol, bar_ts, place
