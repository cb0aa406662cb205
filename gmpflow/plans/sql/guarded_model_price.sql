-- Guarded model price for Upcoming rows with QIB not 0, the stored momentum standing in for the model gain.
WITH m AS (
  SELECT seq, name, coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS ip, coalesce(CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp END, 0) AS g, coalesce(CASE WHEN isnan(CAST(CAST(gmp_momentum AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp_momentum END, 0) AS gain_in
  FROM ipo_master WHERE status = 'Upcoming' AND coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) <> 0
), p AS (
  SELECT *, ip * (1 + gain_in / 100) AS raw FROM m
)
SELECT seq, name,
       CASE WHEN NOT ip > 0 THEN 0 WHEN raw < ip AND g > 0 THEN ip + g ELSE raw END AS price,
       CASE WHEN NOT ip > 0 THEN gain_in WHEN raw < ip AND g > 0 THEN ((ip + g) - ip) / ip * 100 ELSE gain_in END AS gain,
       CASE WHEN NOT ip > 0 THEN false ELSE raw < ip AND g > 0 END AS floored,
       'AI_Model' AS method
FROM p
