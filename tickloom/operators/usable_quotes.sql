SELECT DISTINCT * FROM price_quotes WHERE isfinite(price) AND price > 0
