-- uses: settled_samples
SELECT job, instance, metric, step_seconds,
    to_timestamp(epoch_us(ts) // 1000000 // step_seconds * step_seconds) AS period_start, count(*) AS samples,
    min(sample_value) AS min_value, max(sample_value) AS max_value, sum(sample_value) AS sum_value,
    arg_max(sample_value, ts) AS last_value
FROM (SELECT *, unnest([300, 3600]) AS step_seconds FROM settled_samples)
WHERE isfinite(sample_value)
GROUP BY ALL
