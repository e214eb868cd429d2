-- uses: settled_samples
WITH steps AS (
    SELECT *, lag(sample_value) OVER w AS before, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS micros
    FROM settled_samples
    WHERE ends_with(metric, '_total') AND isfinite(sample_value)
    WINDOW w AS (PARTITION BY job, instance, metric ORDER BY ts)
)
SELECT job, instance, metric, date_trunc('hour', ts) AS hour_start,
    sum(if(sample_value < before, sample_value, sample_value - before)) AS increase,
    count(*) FILTER (sample_value < before) AS resets, increase / (sum(micros) / 1e6) AS per_second
FROM steps
WHERE before IS NOT NULL
GROUP BY job, instance, metric, hour_start
