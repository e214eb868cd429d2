"""Price changes, candles, risk metrics and data quality checks over the quote archive."""
