-- uses: usable_quotes
SELECT asset, currency, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, first(price ORDER BY ts, seq) AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY ts, seq) AS close, count(*) AS quotes
FROM usable_quotes
GROUP BY ALL
