-- uses: distinct_log
SELECT instance,
    count(duration_s) FILTER (stage = 'fetch') AS fetch_count,
    coalesce(sum(duration_s) FILTER (stage = 'fetch'), 0) AS fetch_seconds,
    count(duration_s) FILTER (stage = 'send') AS send_count,
    coalesce(sum(duration_s) FILTER (stage = 'send'), 0) AS send_seconds,
    count(duration_s) FILTER (stage = 'uptime') AS uptime_count,
    coalesce(sum(duration_s) FILTER (stage = 'uptime'), 0) AS uptime_seconds
FROM distinct_log
GROUP BY ALL
