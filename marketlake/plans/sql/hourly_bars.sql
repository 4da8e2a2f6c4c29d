-- One-hour OHLCV bars per symbol over distinct trades (DuckDB dialect).
WITH trades AS (
    SELECT DISTINCT ON (symbol, id) symbol, id, price, volume, "timestamp" AS ts
    FROM trade_ticks ORDER BY symbol, id, source_file
), norm AS (
    SELECT symbol, id, price, volume,
           CASE WHEN length(CAST(abs(ts) AS VARCHAR)) <= 13 THEN ts * 1000
                WHEN length(CAST(abs(ts) AS VARCHAR)) <= 16
                     THEN ts * CAST(pow(10, 16 - length(CAST(abs(ts) AS VARCHAR))) AS BIGINT)
                ELSE ts // CAST(pow(10, length(CAST(abs(ts) AS VARCHAR)) - 16) AS BIGINT) END AS t_us
    FROM trades
), keyed AS (
    SELECT *, t_us - (t_us % 3600000000) AS bar_us,
           CAST(t_us AS HUGEINT) * 100000000000000000000 + id AS k
    FROM norm
)
SELECT symbol,
       make_timestamp(bar_us) AS bar_ts,
       arg_min(price, k) AS open_price,
       max(price) AS max_price,
       min(price) AS min_price,
       arg_max(price, k) AS close_price,
       sum(volume) AS total_volume,
       sum(price * volume) AS quote_volume,
       CAST(count(*) AS BIGINT) AS trade_count,
       max(price) - min(price) AS price_range,
       (max(price) - min(price)) / NULLIF(min(price), 0) * 100 AS volatility_pct
FROM keyed
GROUP BY symbol, bar_us
