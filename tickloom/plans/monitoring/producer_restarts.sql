-- uses: distinct_log
WITH runs AS (
    SELECT producer, instance, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS entries,
        bool_or(stage = 'uptime') AS died
    FROM distinct_log
    GROUP BY ALL
)
SELECT producer, instance, (row_number() OVER w)::INT AS run_no, first_ts, last_ts, entries, died,
    CASE WHEN run_no > 1 THEN greatest(epoch_us(first_ts) - epoch_us(lag(last_ts) OVER w), 0) / 1e6 END AS silent_seconds
FROM runs
WINDOW w AS (PARTITION BY producer ORDER BY first_ts, instance)
