WITH @clean_bars@, @readjusted@
SELECT "Symbol", "Date", "Open", "High", "Low", "Close", factor FROM readjusted
