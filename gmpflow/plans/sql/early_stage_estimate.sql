-- Rule forecast for Upcoming rows with QIB 0: issue + GMP + 10 * keyword flag.
WITH m AS (
  SELECT seq, name, coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS ip, coalesce(CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp END, 0) AS g, coalesce(CAST(sector_bonus AS DOUBLE), 0) AS b
  FROM ipo_master WHERE status = 'Upcoming' AND coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) = 0
)
SELECT seq, name, ip + g + 10 * b AS price,
       CASE WHEN ip > 0 THEN ((ip + g + 10 * b) - ip) / ip * 100 ELSE 0 END AS gain,
       'GMP_Sector_Logic' AS method
FROM m
