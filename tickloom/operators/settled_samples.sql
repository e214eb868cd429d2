SELECT job, instance, metric, ts, arg_max(sample_value, seq) AS sample_value
FROM metric_samples
WHERE sample_value IS NOT NULL
GROUP BY ALL
