-- uses: job_readings
SELECT * EXCLUDE (tie)
FROM job_readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY job, instance, metric, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) ORDER BY ts DESC, tie DESC
)
