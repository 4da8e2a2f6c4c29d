-- Lag of strongest cross-correlation per pair, ties to the lowest lag (DuckDB dialect).
WITH c AS ({cross_correlation}),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, x, y ORDER BY abs(corr) DESC, lag) AS rk
      FROM c WHERE corr IS NOT NULL)
SELECT symbol, x, y, lag AS best_lag, corr, abs(corr) > band AS significant FROM r WHERE rk = 1
