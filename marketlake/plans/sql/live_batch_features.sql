-- Serving features of each complete 50-bar live batch on the open price (DuckDB dialect).
WITH b AS (
    SELECT DISTINCT ON (capture_id, "timestamp") * FROM live_bars
), r AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY "timestamp") AS rn FROM b
), k AS (
    SELECT *, (rn - 1) // 50 + 1 AS batch_id, rn - ((rn - 1) // 50) * 50 AS pos FROM r
), g AS (
    SELECT capture_id, batch_id, any_value(symbol) AS symbol, count(*) AS cnt,
           arg_max("timestamp", "timestamp") AS ts, arg_max(open_price, "timestamp") AS open_price,
           arg_max(max_price, "timestamp") AS max_price, arg_max(volume_sum, "timestamp") AS volume_sum,
           avg(open_price) AS sma_50,
           sum(CASE WHEN pos = 1 THEN pow(1 - 2 / 51, 49) ELSE (2 / 51) * pow(1 - 2 / 51, 50 - pos) END * open_price) AS ema_50,
           min(open_price) AS min_price, stddev_samp(open_price) AS sd
    FROM k GROUP BY 1, 2
)
SELECT capture_id, CAST(batch_id AS INTEGER) AS batch_id, symbol,
       make_timestamp(CAST(trunc(ts * 1000000) AS BIGINT)) AS bar_ts, open_price, max_price, volume_sum,
       sma_50, ema_50, min_price, sma_50 AS bb_middle, sma_50 + 2 * sd AS bb_upper
FROM g WHERE cnt = 50
