-- Last 24 hours of every symbol of the live feed, ranked by traded value (DuckDB dialect).
WITH feed AS ({parse_feed_messages}),
trades AS (SELECT *, (trade_ts, msg_id, pos) AS k FROM feed WHERE trade_ts IS NOT NULL AND price > 0),
recent AS (SELECT * FROM trades WHERE trade_ts > (SELECT max(trade_ts) FROM trades) - INTERVAL 24 HOUR),
rows AS (
    SELECT symbol, max(trade_ts) AS last_ts, arg_max(price, k) AS last_price, arg_min(price, k) AS open_price,
           max(price) AS max_price, min(price) AS min_price, sum(volume) AS total_volume,
           sum(price * volume) AS quote_volume, count(*) AS trade_count
    FROM recent GROUP BY symbol
)
SELECT *, CAST(row_number() OVER (ORDER BY quote_volume DESC, symbol) AS INTEGER) AS rank,
       (last_price / open_price - 1) * 100 AS change_pct, quote_volume / NULLIF(total_volume, 0) AS average_price
FROM rows
