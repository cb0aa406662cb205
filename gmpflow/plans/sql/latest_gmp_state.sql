-- Latest (GMP, QIB) per exact name: greatest date_time, ties to the greatest id.
SELECT ipo_name, date_time AS last_time, gmp, sub, rows
FROM (
  SELECT *, row_number() OVER (PARTITION BY ipo_name ORDER BY date_time DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY ipo_name) AS rows
  FROM gmp_history
) WHERE rn = 1
