-- uses: settled_samples
WITH checks AS (
    SELECT *, count(*) FILTER (sample_value <> 0) OVER w AS successes, lead(ts) OVER w AS next_ts
    FROM settled_samples
    WHERE metric = 'up'
    WINDOW w AS (PARTITION BY job, instance ORDER BY ts)
)
SELECT job, instance, min(ts) AS started_at, max(ts) AS last_down_at, count(*) AS failed_scrapes,
    last(next_ts ORDER BY ts) AS recovered_at, (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_seconds
FROM checks
WHERE sample_value = 0
GROUP BY job, instance, successes
