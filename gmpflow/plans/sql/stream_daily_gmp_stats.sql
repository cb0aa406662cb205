-- Per name (as stored) and calendar day: rows, min / max / mean of GMP over non-null non-NaN values,
-- and the GMP of the day's last row (greatest date_time, ties to the greatest id).
SELECT ipo_name, day, observations, min_gmp, max_gmp, avg_gmp, last_gmp
FROM (
  SELECT ipo_name, CAST(date_time AS DATE) AS day, gmp AS last_gmp,
         row_number() OVER w_last AS rn,
         count(*) OVER w AS observations,
         min(CASE WHEN isnan(gmp) THEN NULL ELSE gmp END) OVER w AS min_gmp,
         max(CASE WHEN isnan(gmp) THEN NULL ELSE gmp END) OVER w AS max_gmp,
         avg(CASE WHEN isnan(gmp) THEN NULL ELSE gmp END) OVER w AS avg_gmp
  FROM gmp_history
  WINDOW w AS (PARTITION BY ipo_name, CAST(date_time AS DATE)),
         w_last AS (PARTITION BY ipo_name, CAST(date_time AS DATE) ORDER BY date_time DESC, id DESC)
) WHERE rn = 1
