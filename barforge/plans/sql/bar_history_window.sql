WITH @as_of@, @clean_bars@, @universe@, @series_bars@
SELECT "SymbolID", "Date", "Open", "High", "Low", "Close", "Volume" FROM series_bars
