-- uses: distinct_log
WITH levels AS (
    SELECT 'day' AS level, stage, producer, ts::DATE AS day, ok, duration_s FROM distinct_log
    UNION ALL SELECT 'producer', stage, producer, NULL, ok, duration_s FROM distinct_log
    UNION ALL SELECT 'fleet', stage, NULL, NULL, ok, duration_s FROM distinct_log
)
SELECT level, stage, producer, day, count(*) AS calls, count(*) FILTER (ok) AS succeeded,
    count(*) FILTER (NOT ok) AS failed, count(*) FILTER (ok IS NULL) AS unacknowledged, count(duration_s) AS timed,
    coalesce(sum(duration_s), 0) AS total_seconds, avg(duration_s) AS mean_seconds, max(duration_s) AS max_seconds
FROM levels
GROUP BY ALL
