-- Listed rows with the first failed training rule, and the gain of kept rows.
WITH m AS (
  SELECT seq, name, coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS ip, coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) AS q, coalesce(CASE WHEN isnan(CAST(CAST(listing_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE listing_price END, 0) AS lp
  FROM ipo_master WHERE status = 'Listed'
), r AS (
  SELECT *, CASE WHEN ip <= 0 THEN 'issue_price' WHEN q <= 0 THEN 'sub_qib' WHEN lp <= 0 THEN 'listing_price' ELSE 'kept' END AS reason
  FROM m
)
SELECT seq, name, reason, CASE WHEN reason = 'kept' THEN (lp - ip) / ip * 100 END AS gain FROM r
