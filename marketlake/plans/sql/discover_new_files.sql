-- Listed trade CSV objects whose base name the ledger does not record (DuckDB dialect).
WITH cand AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS filename, size_bytes, modified_at
    FROM trade_files WHERE starts_with(path, 'landing/trades/') AND ends_with(path, '.csv')
), loaded AS (
    SELECT DISTINCT regexp_extract(filename, '([^/]*)$', 1) AS filename FROM load_ledger
)
SELECT path, filename, size_bytes, modified_at FROM cand
WHERE filename NOT IN (SELECT filename FROM loaded)
