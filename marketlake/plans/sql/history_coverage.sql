-- State of the trade files of every symbol and month, and the trades of the month (DuckDB dialect).
WITH named AS (
    SELECT size_bytes, regexp_extract(path, '([^/]*)$', 1) AS filename FROM trade_files
    WHERE starts_with(path, 'landing/trades/') AND ends_with(path, '.csv')
), files AS (
    SELECT regexp_extract(filename, '^(.+?)-trades-', 1) AS symbol,
           regexp_extract(filename, '^.+?-trades-(\d{4}-(0[1-9]|1[0-2]))', 1) AS month, size_bytes = 0 AS empty,
           filename IN (SELECT regexp_extract(filename, '([^/]*)$', 1) FROM load_ledger) AS loaded
    FROM named
), months AS (
    SELECT symbol, month, count(*) AS files, count(*) FILTER (empty) AS empty_files,
           count(*) FILTER (loaded) AS loaded_files, bool_or(NOT empty AND NOT loaded) AS waits
    FROM files WHERE month <> '' GROUP BY 1, 2
), calendar AS (
    SELECT symbol, strftime(unnest(generate_series(CAST(min(month) || '-01' AS DATE), CAST(max(month) || '-01' AS DATE),
                                                   INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM months GROUP BY symbol
), times AS (
    SELECT symbol, id, CAST(epoch_ms(CAST("timestamp" // CAST(pow(10, greatest(
               length(CAST("timestamp" AS VARCHAR)) - 13, 0)) AS BIGINT) AS BIGINT)) AS DATE) AS day
    FROM trade_ticks
), trading AS (
    SELECT symbol, strftime(day, '%Y-%m') AS month, count(DISTINCT id) AS trades, count(DISTINCT day) AS trade_days
    FROM times GROUP BY 1, 2
)
SELECT symbol, month, coalesce(files, 0) AS files, coalesce(empty_files, 0) AS empty_files,
       coalesce(loaded_files, 0) AS loaded_files,
       CASE WHEN files IS NULL THEN 'missing' WHEN files = empty_files THEN 'empty'
            WHEN waits THEN 'waiting' ELSE 'loaded' END AS status,
       coalesce(trades, 0) AS trades, coalesce(trade_days, 0) AS trade_days
FROM calendar LEFT JOIN months USING (symbol, month) LEFT JOIN trading USING (symbol, month)
