-- uses: settled_samples
SELECT job, instance, metric, sample_ts, arg_max(sample_value, ts) AS sample_value, max(ts) AS source_ts
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS sample_ts FROM settled_samples)
WHERE ts <= sample_ts AND sample_ts < ts + INTERVAL 300 SECOND
GROUP BY ALL
