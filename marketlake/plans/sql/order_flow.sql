-- Bought and sold volume per symbol and hour (DuckDB dialect).
WITH trades AS (
    SELECT DISTINCT ON (symbol, id) symbol, id, price, volume, is_buyer_maker, "timestamp" AS ts,
           length(CAST(abs("timestamp") AS VARCHAR)) AS digits
    FROM trade_ticks ORDER BY symbol, id, source_file
), hours AS (
    SELECT symbol, date_trunc('hour', make_timestamp(CASE WHEN digits <= 13 THEN ts * 1000
               WHEN digits <= 16 THEN ts * CAST(pow(10, 16 - digits) AS BIGINT)
               ELSE ts // CAST(pow(10, digits - 16) AS BIGINT) END)) AS bar_ts,
           coalesce(sum(volume) FILTER (NOT coalesce(is_buyer_maker, false)), 0) AS bought_volume,
           coalesce(sum(volume) FILTER (is_buyer_maker), 0) AS sold_volume, sum(price * volume) AS traded
    FROM trades WHERE price <> 0 AND volume IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, bar_ts, bought_volume, sold_volume,
       (bought_volume - sold_volume) / NULLIF(bought_volume + sold_volume, 0) AS imbalance,
       traded / NULLIF(bought_volume + sold_volume, 0) AS average_price,
       sum(bought_volume - sold_volume) OVER (PARTITION BY symbol ORDER BY bar_ts) AS running_delta
FROM hours
