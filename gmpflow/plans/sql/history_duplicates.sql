-- Log rows repeating an earlier observation exactly (null = null, NaN = NaN), apart from id.
SELECT id, first_id, ipo_name, date_time
FROM (
  SELECT *, min(id) OVER (PARTITION BY ipo_name, date_time, gmp, sub, nifty_trend, vix) AS first_id FROM gmp_history
) WHERE id > first_id
