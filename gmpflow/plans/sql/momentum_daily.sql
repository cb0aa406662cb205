-- Momentum at the end of each observed day: day's last GMP minus the last GMP at least 3 days earlier, else the first.
WITH o AS (
  SELECT ipo_name, CAST(date_time AS DATE) AS day, gmp,
         row_number() OVER (PARTITION BY ipo_name, CAST(date_time AS DATE) ORDER BY date_time DESC, id DESC) AS lrn,
         row_number() OVER (PARTITION BY ipo_name ORDER BY date_time, id) AS frn
  FROM gmp_history
), d AS (
  SELECT ipo_name, day, max(CASE WHEN lrn = 1 THEN gmp END) AS cur FROM o GROUP BY ipo_name, day
), f AS (
  SELECT ipo_name, max(CASE WHEN frn = 1 THEN gmp END) AS first_gmp FROM o GROUP BY ipo_name
), w AS (
  SELECT d.*, f.first_gmp,
         last(cur) OVER win AS past_last, count(*) OVER win AS past_n
  FROM d JOIN f USING (ipo_name)
  WINDOW win AS (PARTITION BY ipo_name ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 3 DAY PRECEDING)
), p AS (
  SELECT ipo_name, day, cur, CASE WHEN past_n > 0 THEN past_last ELSE first_gmp END AS past FROM w
)
SELECT ipo_name, day,
       CASE WHEN cur IS NULL OR isnan(CAST(CAST(cur AS VARCHAR) AS DOUBLE)) OR past IS NULL OR isnan(CAST(CAST(past AS VARCHAR) AS DOUBLE)) THEN 0 ELSE cur - past END AS momentum
FROM p
