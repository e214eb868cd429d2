-- uses: usable_quotes
SELECT *, count(*) OVER w AS quotes_24h, min(price) OVER w AS low_24h, max(price) OVER w AS high_24h,
    avg(price) OVER w AS mean_24h
FROM usable_quotes
WINDOW w AS (PARTITION BY asset, currency ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
