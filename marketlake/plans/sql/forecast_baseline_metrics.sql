-- Last-close forecast scored per symbol and split: RMSE, MAE, MAPE, R squared (DuckDB dialect).
WITH t AS ({build_indicator_table}),
c AS (SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL),
l AS (SELECT *, lead(close_price) OVER (PARTITION BY symbol ORDER BY bar_ts) AS target FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS rn,
             count(*) OVER (PARTITION BY symbol) AS n FROM l WHERE target IS NOT NULL),
r AS (SELECT symbol, CASE WHEN rn > n - (n + 4) // 5 THEN 'test' ELSE 'train' END AS split,
             target AS y, close_price AS p FROM k)
SELECT symbol, split, CAST(count(*) AS BIGINT) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) * 100 AS mape,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM r GROUP BY symbol, split
