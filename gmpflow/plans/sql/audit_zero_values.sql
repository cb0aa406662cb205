-- Listed rows with a zero issue price or size, and counts of zero VIX values.
SELECT 'issue_price_zero' AS "check", seq, name, CAST(NULL AS BIGINT) AS count
FROM ipo_master WHERE status = 'Listed' AND issue_price = 0
UNION ALL
SELECT 'size_zero', seq, name, NULL FROM ipo_master WHERE status = 'Listed' AND ipo_size_cr = 0
UNION ALL
SELECT 'avg_vix_zero', NULL, NULL, count(*) FILTER (WHERE avg_vix = 0) FROM ipo_master WHERE status = 'Listed'
UNION ALL
SELECT 'current_vix_zero', NULL, NULL, count(*) FILTER (WHERE current_vix = 0) FROM ipo_master WHERE status = 'Listed'
