-- Closes of the index and volatility series from 40 days before 2026-06-30 through that date.
SELECT symbol, bar_date, close FROM market_bars
WHERE symbol IN ('NX50', 'NXVOL') AND bar_date BETWEEN DATE '2026-06-30' - INTERVAL 40 DAY AND DATE '2026-06-30'
