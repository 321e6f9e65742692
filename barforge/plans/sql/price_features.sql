-- The union of the ten indicator statements.
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:moving_average@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:price_ratio@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:trend@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:volatility@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:rsi@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:stochastic_k@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:stochastic_d@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:obv@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:macd@)
UNION ALL
SELECT "Date", "SymbolID", "AttributeID", "Horizon", "Value" FROM (@job:ohlcv_long@)
