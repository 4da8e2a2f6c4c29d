-- Per-file validation counts of raw trade rows (DuckDB dialect).
WITH t AS (
    SELECT *, length(CAST(abs("timestamp") AS VARCHAR)) AS digits FROM trade_ticks
), norm AS (
    SELECT *, CASE WHEN digits <= 13 THEN "timestamp" * 1000
                   WHEN digits <= 16 THEN "timestamp" * CAST(pow(10, 16 - digits) AS BIGINT)
                   ELSE "timestamp" // CAST(pow(10, digits - 16) AS BIGINT) END AS t_us
    FROM t
), ids AS (
    SELECT DISTINCT source_file, symbol, id FROM trade_ticks
), shared AS (
    SELECT i.source_file, count(*) AS distinct_ids,
           count(*) FILTER (WHERE f.files > 1) AS shared_ids
    FROM ids i JOIN (SELECT symbol, id, count(*) AS files FROM ids GROUP BY 1, 2) f USING (symbol, id)
    GROUP BY 1
)
SELECT n.source_file, regexp_extract(n.source_file, '-trades-(\d{4}-\d{2})', 1) AS file_month,
       CAST(count(*) AS BIGINT) AS lines, CAST(any_value(s.distinct_ids) AS BIGINT) AS distinct_ids,
       CAST(count(*) - any_value(s.distinct_ids) AS BIGINT) AS repeated_lines,
       CAST(any_value(s.shared_ids) AS BIGINT) AS shared_ids,
       CAST(count(*) FILTER (WHERE price = 0) AS BIGINT) AS zero_prices,
       CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS null_volumes,
       CAST(min(digits) AS INTEGER) AS min_digits, CAST(max(digits) AS INTEGER) AS max_digits,
       CAST(count(*) FILTER (WHERE strftime(make_timestamp(t_us), '%Y-%m')
                                   <> regexp_extract(n.source_file, '-trades-(\d{4}-\d{2})', 1)) AS BIGINT) AS late_trades
FROM norm n JOIN shared s USING (source_file)
GROUP BY n.source_file
