-- Listing gain in percent; null when the issue price is 0.
SELECT seq, CASE WHEN ip = 0 THEN NULL ELSE (lp - ip) / ip * 100 END AS gain
FROM (SELECT seq, coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS ip, coalesce(CASE WHEN isnan(CAST(CAST(listing_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE listing_price END, 0) AS lp FROM ipo_master)
