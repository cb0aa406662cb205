-- Listing gain of trainable Listed issues by keyword flag and fiscal year of listing.
WITH m AS (
  SELECT sector_bonus,
         coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS ip,
         coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) AS q,
         coalesce(CASE WHEN isnan(CAST(CAST(listing_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE listing_price END, 0) AS lp,
         CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(listing_date, '%Y-%m-%d') END AS ld
  FROM ipo_master WHERE status = 'Listed'
), k AS (
  SELECT sector_bonus, (lp - ip) / ip * 100 AS gain,
         CASE WHEN month(ld) >= 4 THEN year(ld) ELSE year(ld) - 1 END AS fy
  FROM m WHERE ip > 0 AND q > 0 AND lp > 0 AND ld IS NOT NULL
)
SELECT sector_bonus, printf('%d-%02d', fy, (fy + 1) % 100) AS fiscal_year, count(*) AS issues,
       avg(gain) AS avg_gain, min(gain) AS min_gain, max(gain) AS max_gain
FROM k GROUP BY sector_bonus, fy
