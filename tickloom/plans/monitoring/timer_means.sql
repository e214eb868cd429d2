-- uses: settled_samples
WITH readings AS (
    SELECT job, instance, left(c.metric, -6) AS timer, ts, c.sample_value AS n, s.sample_value AS total
    FROM settled_samples c JOIN settled_samples s USING (job, instance, ts)
    WHERE ends_with(c.metric, '_count') AND s.metric = left(c.metric, -6) || '_sum' AND isfinite(n) AND isfinite(total)
),
steps AS (
    SELECT *, n - lag(n) OVER w AS more_calls, total - lag(total) OVER w AS more_seconds
    FROM readings
    WINDOW w AS (PARTITION BY job, instance, timer ORDER BY ts)
)
SELECT job, instance, timer, date_trunc('hour', ts) AS hour_start,
    sum(if(least(more_calls, more_seconds) < 0, n, more_calls)) AS calls,
    sum(if(least(more_calls, more_seconds) < 0, total, more_seconds)) AS seconds,
    seconds / nullif(calls, 0) AS mean_seconds
FROM steps
WHERE more_calls IS NOT NULL
GROUP BY job, instance, timer, hour_start
