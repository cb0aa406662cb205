-- Stamped VIX of each log row against the latest non-NaN NXVOL close on or before the row's date.
SELECT h.id, h.vix, b.close AS market_vix,
       CASE WHEN h.vix IS NULL OR isnan(CAST(CAST(h.vix AS VARCHAR) AS DOUBLE)) OR b.close IS NULL THEN NULL ELSE h.vix - b.close END AS diff
FROM (SELECT id, vix, CAST(date_time AS DATE) AS day FROM gmp_history) h
ASOF LEFT JOIN (SELECT bar_date, close FROM market_bars WHERE symbol = 'NXVOL' AND NOT isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))) b
  ON h.day >= b.bar_date
