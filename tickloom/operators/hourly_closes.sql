-- uses: usable_quotes
SELECT asset, currency, date_trunc('hour', ts) AS hour_start, last(price ORDER BY ts, seq) AS close
FROM usable_quotes
GROUP BY ALL
