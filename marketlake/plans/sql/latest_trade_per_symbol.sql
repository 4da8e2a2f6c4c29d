-- Latest parsed live trade per symbol with the first price and a readable UTC time (DuckDB dialect).
WITH t AS ({parse_feed_messages}),
k AS (SELECT * FROM t WHERE trade_ts IS NOT NULL)
SELECT symbol, arg_max(venue_symbol, (trade_ts, msg_id, pos)) AS venue_symbol,
       max(trade_ts) AS trade_ts, arg_max(price, (trade_ts, msg_id, pos)) AS price,
       arg_max(volume, (trade_ts, msg_id, pos)) AS volume, arg_min(price, (trade_ts, msg_id, pos)) AS first_price,
       CAST(count(*) AS BIGINT) AS trades, strftime(max(trade_ts), '%Y-%m-%d %H:%M:%S') AS human_time
FROM k GROUP BY symbol
