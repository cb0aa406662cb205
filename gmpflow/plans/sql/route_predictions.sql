-- Prediction table for every Upcoming row: the rule when QIB is 0, else the guarded model price.
WITH m AS (
  SELECT seq, name, coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS ip, coalesce(CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp END, 0) AS g, coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) AS q,
         coalesce(CAST(sector_bonus AS DOUBLE), 0) AS b, coalesce(CASE WHEN isnan(CAST(CAST(gmp_momentum AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp_momentum END, 0) AS gain_in
  FROM ipo_master WHERE status = 'Upcoming'
), p AS (
  SELECT *, ip * (1 + gain_in / 100) AS raw, ip + g + 10 * b AS rule_price FROM m
)
SELECT seq, name, ip AS issue_price,
       CASE WHEN q = 0 THEN (CASE WHEN ip > 0 THEN (rule_price - ip) / ip * 100 ELSE 0 END)
            WHEN NOT ip > 0 THEN gain_in WHEN raw < ip AND g > 0 THEN ((ip + g) - ip) / ip * 100 ELSE gain_in END
         AS predicted_gain_percent,
       CASE WHEN q = 0 THEN rule_price WHEN NOT ip > 0 THEN 0 WHEN raw < ip AND g > 0 THEN ip + g ELSE raw END
         AS predicted_final_price,
       g AS current_gmp, q AS sub_qib,
       CASE WHEN q = 0 THEN 'GMP_Sector_Logic' ELSE 'AI_Model' END AS method,
       TIMESTAMP '2026-06-30 23:59:59' AS prediction_date
FROM p
