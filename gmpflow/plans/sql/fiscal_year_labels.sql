-- April-to-March fiscal year of each observation, with row and distinct-name counts.
WITH h AS (
  SELECT ipo_name, CASE WHEN month(date_time) >= 4 THEN year(date_time) ELSE year(date_time) - 1 END AS fy
  FROM gmp_history
)
SELECT printf('%d-%02d', fy, (fy + 1) % 100) AS fiscal_year, count(*) AS observations, count(DISTINCT ipo_name) AS names
FROM h GROUP BY fy
