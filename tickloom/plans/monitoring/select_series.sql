-- uses: settled_samples
SELECT * FROM settled_samples
WHERE regexp_full_match(metric, '(btc|eth)_(diff|performance|growth)')
    AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL 24 HOUR
