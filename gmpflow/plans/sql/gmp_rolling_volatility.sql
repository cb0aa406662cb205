-- Per row: count, mean and sample stddev of the name's non-NaN GMP over the 7 days up to the row's time.
SELECT id, n, CASE WHEN n > 0 THEN mean END AS mean, CASE WHEN n >= 2 THEN sd END AS stddev
FROM (
  SELECT id,
         count(g) OVER w AS n, avg(g) OVER w AS mean, stddev_samp(g) OVER w AS sd
  FROM (SELECT *, CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN NULL ELSE gmp END AS g FROM gmp_history)
  WINDOW w AS (PARTITION BY ipo_name ORDER BY date_time RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW)
)
