-- Last NXVOL close in the 40 days through 2026-06-30; 12 when absent, NaN or 0.
WITH b AS (
  SELECT bar_date, close FROM market_bars
  WHERE symbol = 'NXVOL' AND bar_date BETWEEN DATE '2026-06-30' - INTERVAL 40 DAY AND DATE '2026-06-30'
  ORDER BY bar_date DESC LIMIT 1
)
SELECT DATE '2026-06-30' AS as_of,
       coalesce((SELECT CASE WHEN isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE)) OR close = 0 THEN 12.0 ELSE close END FROM b), 12.0) AS vix
