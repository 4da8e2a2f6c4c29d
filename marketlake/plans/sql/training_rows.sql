-- Labelled next-close rows of complete indicator rows with the chronological split (DuckDB dialect).
WITH t AS ({build_indicator_table}),
c AS (SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL),
l AS (SELECT *, lead(close_price) OVER (PARTITION BY symbol ORDER BY bar_ts) AS target FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS rn,
             count(*) OVER (PARTITION BY symbol) AS n FROM l WHERE target IS NOT NULL)
SELECT symbol, bar_ts, bb_upper, min_price, max_price, ema_50, open_price, target,
       CASE WHEN rn > n - (n + 4) // 5 THEN 'test' ELSE 'train' END AS split
FROM k
