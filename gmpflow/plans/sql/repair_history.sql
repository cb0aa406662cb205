-- The change log with clean names, one row for each repeated one, and market values as of the row's date where they were missing.
WITH d AS (
  SELECT DISTINCT CAST(date_time AS DATE) AS as_of FROM gmp_history
), idx AS (
  SELECT d.as_of, b.bar_date, b.close FROM d JOIN market_bars b
    ON b.symbol = 'NX50' AND NOT isnan(CAST(CAST(b.close AS VARCHAR) AS DOUBLE)) AND b.bar_date BETWEEN d.as_of - INTERVAL 40 DAY AND d.as_of
), l AS (
  SELECT as_of, arg_max(close, bar_date) AS last, max(bar_date) AS last_date FROM idx GROUP BY as_of
), p AS (
  SELECT idx.as_of, l.last,
         row_number() OVER (PARTITION BY idx.as_of
                            ORDER BY abs(date_diff('day', l.last_date - INTERVAL 30 DAY, idx.bar_date)), idx.bar_date DESC) AS rn,
         idx.close AS past
  FROM idx JOIN l USING (as_of)
), t AS (
  SELECT as_of, CASE WHEN past = 0 THEN 0 ELSE (last - past) / past END AS trend FROM p WHERE rn = 1
), v AS (
  SELECT d.as_of, arg_max(b.close, b.bar_date) AS c FROM d JOIN market_bars b
    ON b.symbol = 'NXVOL' AND b.bar_date BETWEEN d.as_of - INTERVAL 40 DAY AND d.as_of GROUP BY d.as_of
), h AS (
  SELECT * REPLACE (regexp_replace(
         regexp_replace(regexp_replace(ipo_name, '(?s)(NSE|BSE)[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*SME.*', ''),
                        '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$', '', 'g'),
         'IPO(U|O|C|CT|LT|CAllotted|L@.*)$', '') AS ipo_name) FROM gmp_history
), k AS (
  SELECT DISTINCT ON (ipo_name, date_time, gmp, sub) * FROM h ORDER BY ipo_name, date_time, gmp, sub, id
)
SELECT id, date_time, ipo_name, gmp, sub,
       CASE WHEN nifty_trend IS NULL OR isnan(nifty_trend) THEN coalesce(t.trend, 0) ELSE nifty_trend END AS nifty_trend,
       CASE WHEN vix IS NULL OR isnan(CAST(CAST(vix AS VARCHAR) AS DOUBLE)) OR vix = 0 THEN CASE WHEN v.c IS NULL OR isnan(CAST(CAST(v.c AS VARCHAR) AS DOUBLE)) OR v.c = 0 THEN 12.0 ELSE v.c END ELSE vix END AS vix
FROM k LEFT JOIN t ON t.as_of = CAST(date_time AS DATE) LEFT JOIN v ON v.as_of = CAST(date_time AS DATE)
