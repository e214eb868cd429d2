-- uses: job_readings
SELECT job, instance, metric, sample_ts, last(sample_value ORDER BY ts, tie) AS sample_value
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS sample_ts FROM job_readings)
WHERE ts <= sample_ts AND sample_ts < ts + INTERVAL 300 SECOND
GROUP BY ALL
