-- 30-day return of NX50 at 2026-06-30 from the bar nearest 30 days before the last bar (later on ties).
WITH b AS (
  SELECT bar_date, close FROM market_bars
  WHERE symbol = 'NX50' AND NOT isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))
    AND bar_date BETWEEN DATE '2026-06-30' - INTERVAL 40 DAY AND DATE '2026-06-30'
), l AS (
  SELECT arg_max(close, bar_date) AS last, max(bar_date) AS last_date FROM b
), p AS (
  SELECT b.close AS past FROM b, l
  ORDER BY abs(date_diff('day', l.last_date - INTERVAL 30 DAY, b.bar_date)), b.bar_date DESC LIMIT 1
)
SELECT DATE '2026-06-30' AS as_of,
       coalesce((SELECT CASE WHEN past = 0 THEN 0 ELSE (l.last - past) / past END FROM p, l), 0) AS trend
