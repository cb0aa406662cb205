-- Rows a change-only logger keeps: non-zero rows whose (GMP, QIB) differs from the previous kept row.
WITH r AS (
  SELECT id, date_time, ipo_name, gmp, sub,
         coalesce(CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp END, 0) AS g,
         coalesce(CASE WHEN isnan(CAST(CAST(sub AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub END, 0) AS s
  FROM gmp_history
), k AS (
  SELECT *, lag(g) OVER w AS pg, lag(s) OVER w AS ps
  FROM r WHERE g <> 0 OR s <> 0
  WINDOW w AS (PARTITION BY ipo_name ORDER BY date_time, id)
)
SELECT id, date_time, ipo_name, gmp, sub FROM k WHERE pg IS NULL OR pg <> g OR ps <> s
