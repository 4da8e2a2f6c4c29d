-- Calendar flags and cyclical encodings of every daily bar, Monday = 0 (DuckDB dialect).
WITH d AS ({daily_bars}),
c AS (SELECT symbol, day, isodow(day) - 1 AS dow, month(day) AS mon FROM d)
SELECT symbol, day, CAST(dow AS INTEGER) AS day_of_week, CAST(mon AS INTEGER) AS month,
       CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(CASE WHEN dow >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN last_day(day) = day THEN 1 ELSE 0 END AS INTEGER) AS is_month_end,
       CAST(CASE WHEN last_day(day) = day AND mon % 3 = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_quarter_end,
       sin(2 * pi() * dow / 7) AS day_sin, cos(2 * pi() * dow / 7) AS day_cos,
       sin(2 * pi() * mon / 12) AS month_sin, cos(2 * pi() * mon / 12) AS month_cos
FROM c
