-- uses: latest_values
SELECT *, age_seconds >= 300 AS stale
FROM (SELECT *, (epoch_us((SELECT max(ts) FROM metric_samples)) - epoch_us(ts)) / 1e6 AS age_seconds FROM latest_values)
