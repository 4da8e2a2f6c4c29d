-- Complete 50-bar batches per live capture (DuckDB dialect).
WITH b AS (
    SELECT DISTINCT ON (capture_id, "timestamp") capture_id, symbol, "timestamp" FROM live_bars
), r AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY "timestamp") AS rn FROM b
), g AS (
    SELECT capture_id, CAST((rn - 1) // 50 + 1 AS INTEGER) AS batch_id, any_value(symbol) AS symbol,
           count(*) AS cnt, min("timestamp") AS t0, max("timestamp") AS t1
    FROM r GROUP BY 1, 2
)
SELECT capture_id, batch_id, symbol, CAST(cnt AS INTEGER) AS row_count,
       make_timestamp(CAST(trunc(t0 * 1000000) AS BIGINT)) AS first_ts,
       make_timestamp(CAST(trunc(t1 * 1000000) AS BIGINT)) AS last_ts
FROM g WHERE cnt = 50
