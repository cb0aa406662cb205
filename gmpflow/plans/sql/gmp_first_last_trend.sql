-- Per master row: last logged GMP minus first logged GMP of its exact name; 0 without history.
WITH o AS (
  SELECT ipo_name, coalesce(CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp END, 0) AS g,
         row_number() OVER (PARTITION BY ipo_name ORDER BY date_time, id) AS first_rn,
         row_number() OVER (PARTITION BY ipo_name ORDER BY date_time DESC, id DESC) AS last_rn
  FROM gmp_history
), t AS (
  SELECT ipo_name, max(CASE WHEN last_rn = 1 THEN g END) - max(CASE WHEN first_rn = 1 THEN g END) AS trend
  FROM o GROUP BY ipo_name
)
SELECT m.seq, m.name, coalesce(t.trend, 0) AS gmp_trend FROM ipo_master m LEFT JOIN t ON m.name = t.ipo_name
