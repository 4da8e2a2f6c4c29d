-- The 1440 newest minute closes per symbol, rank 1 = newest (DuckDB dialect).
WITH mb AS ({minute_bars}),
r AS (SELECT symbol, bar_ts, close_price,
             row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS rank FROM mb)
SELECT symbol, CAST(rank AS INTEGER) AS rank, bar_ts, close_price FROM r WHERE rank <= 1440
