-- Trend and volatility level as of every NX50 trading day from 2024-01-01, each over its own 40-day window.
WITH d AS (
  SELECT DISTINCT bar_date AS as_of FROM market_bars WHERE symbol = 'NX50' AND bar_date >= DATE '2024-01-01'
), idx AS (
  SELECT d.as_of, b.bar_date, b.close FROM d JOIN market_bars b
    ON b.symbol = 'NX50' AND NOT isnan(CAST(CAST(b.close AS VARCHAR) AS DOUBLE)) AND b.bar_date BETWEEN d.as_of - INTERVAL 40 DAY AND d.as_of
), l AS (
  SELECT as_of, arg_max(close, bar_date) AS last, max(bar_date) AS last_date FROM idx GROUP BY as_of
), p AS (
  SELECT idx.as_of, l.last,
         row_number() OVER (PARTITION BY idx.as_of
                            ORDER BY abs(date_diff('day', l.last_date - INTERVAL 30 DAY, idx.bar_date)), idx.bar_date DESC) AS rn,
         idx.close AS past
  FROM idx JOIN l USING (as_of)
), t AS (
  SELECT as_of, CASE WHEN past = 0 THEN 0 ELSE (last - past) / past END AS trend FROM p WHERE rn = 1
), v AS (
  SELECT d.as_of, arg_max(b.close, b.bar_date) AS c FROM d JOIN market_bars b
    ON b.symbol = 'NXVOL' AND b.bar_date BETWEEN d.as_of - INTERVAL 40 DAY AND d.as_of GROUP BY d.as_of
)
SELECT d.as_of, coalesce(t.trend, 0) AS trend,
       CASE WHEN v.c IS NULL OR isnan(CAST(CAST(v.c AS VARCHAR) AS DOUBLE)) OR v.c = 0 THEN 12.0 ELSE v.c END AS vix
FROM d LEFT JOIN t USING (as_of) LEFT JOIN v USING (as_of)
