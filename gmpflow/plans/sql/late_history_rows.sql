-- Rows whose time lies more than an hour before the greatest time among rows with a smaller id.
SELECT id, ipo_name, date_time, CAST(epoch(high) - epoch(date_time) AS BIGINT) AS lateness_seconds
FROM (
  SELECT *, max(date_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM gmp_history
) WHERE date_time < high - INTERVAL 1 HOUR
