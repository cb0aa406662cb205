-- Last (GMP, QIB) of each name on each observed calendar day, with the day's row count.
SELECT ipo_name, day, gmp, sub, observations
FROM (
  SELECT *, CAST(date_time AS DATE) AS day,
         row_number() OVER (PARTITION BY ipo_name, CAST(date_time AS DATE) ORDER BY date_time DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY ipo_name, CAST(date_time AS DATE)) AS observations
  FROM gmp_history
) WHERE rn = 1
