-- Ten Listed issues with the highest QIB multiple per fiscal year of listing (ties to smaller seq).
WITH m AS (
  SELECT seq, name, sub_qib, try_strptime(listing_date, '%Y-%m-%d') AS ld
  FROM ipo_master
  WHERE status = 'Listed' AND regexp_full_match(listing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND sub_qib IS NOT NULL AND NOT isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE))
), y AS (
  SELECT *, CASE WHEN month(ld) >= 4 THEN year(ld) ELSE year(ld) - 1 END AS fy FROM m WHERE ld IS NOT NULL
), r AS (
  SELECT printf('%d-%02d', fy, (fy + 1) % 100) AS fiscal_year,
         CAST(row_number() OVER (PARTITION BY fy ORDER BY sub_qib DESC, seq) AS INTEGER) AS rank, seq, name, sub_qib
  FROM y
)
SELECT * FROM r WHERE rank <= 10
