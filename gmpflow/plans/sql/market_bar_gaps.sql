-- Per symbol: span, bars, weekdays without a bar, NaN and zero closes.
WITH s AS (
  SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bars,
         count(DISTINCT bar_date) FILTER (WHERE isodow(bar_date) <= 5) AS weekday_bars,
         count(*) FILTER (WHERE isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))) AS nan_closes,
         count(*) FILTER (WHERE close = 0) AS zero_closes
  FROM market_bars GROUP BY symbol
)
SELECT symbol, first_date, last_date, bars,
       (SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5) - weekday_bars
         AS missing_weekdays,
       nan_closes, zero_closes
FROM s
