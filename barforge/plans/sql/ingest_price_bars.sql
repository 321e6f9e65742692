WITH @clean_bars@
SELECT "Symbol", "Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Splits", fetch_id, fetched_at
FROM clean_bars
