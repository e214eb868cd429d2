-- uses: usable_quotes
SELECT asset, currency, resolution, date_trunc(resolution, ts) AS period_start, first(price ORDER BY ts, seq) AS open,
    max(price) AS high, min(price) AS low, last(price ORDER BY ts, seq) AS close, count(*) AS quotes
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM usable_quotes)
GROUP BY ALL
