-- uses: distinct_log
SELECT producer, window_start, count(*) FILTER (ok) AS sent, count(*) FILTER (NOT ok) AS errors,
    errors / count(*) AS error_rate
FROM (SELECT *, to_timestamp((epoch_us(ts) // 300000000 - unnest(range(6))) * 300) AS window_start FROM distinct_log)
WHERE stage = 'send' AND ok IS NOT NULL
GROUP BY producer, window_start
