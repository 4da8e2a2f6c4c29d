-- Capture-rule bars by a recursive walk over each symbol's ordered trades (DuckDB dialect).
WITH RECURSIVE t AS ({parse_feed_messages}),
k AS (
    SELECT symbol, epoch_us(trade_ts) AS tu, price, volume,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_ts, msg_id, pos) AS rn
    FROM t WHERE trade_ts IS NOT NULL
),
walk(symbol, rn, last_flush, vol, high, opn, emit, bar_ts, bar_vol, bar_max, bar_open) AS (
    SELECT DISTINCT symbol, CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0.0::DOUBLE, 0.0::DOUBLE, CAST(NULL AS DOUBLE),
           false, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM k
    UNION ALL
    SELECT k.symbol, k.rn,
           CASE WHEN k.tu - w.last_flush >= 60000000 THEN k.tu ELSE w.last_flush END,
           CASE WHEN k.tu - w.last_flush >= 60000000 THEN 0.0 ELSE w.vol + k.volume END,
           CASE WHEN k.tu - w.last_flush >= 60000000 THEN 0.0 ELSE greatest(w.high, k.price) END,
           CASE WHEN k.tu - w.last_flush >= 60000000 THEN k.price ELSE coalesce(w.opn, k.price) END,
           k.tu - w.last_flush >= 60000000,
           k.tu, w.vol + k.volume, greatest(w.high, k.price), coalesce(w.opn, k.price)
    FROM walk w JOIN k ON k.symbol = w.symbol AND k.rn = w.rn + 1
)
SELECT symbol, make_timestamp(bar_ts) AS bar_ts, strftime(make_timestamp(bar_ts), '%Y-%m-%d %H:%M:%S') AS human_time,
       bar_vol AS volume_sum, bar_max AS max_price, bar_open AS open_price
FROM walk WHERE emit
