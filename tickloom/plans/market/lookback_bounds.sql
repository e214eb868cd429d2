SELECT DISTINCT seq, ts, date_trunc('second', ts) - INTERVAL 86400 SECOND AS lo, lo + INTERVAL 3600 SECOND AS hi
FROM price_quotes
