-- uses: decode_metrics
WITH readings AS (
    SELECT metric, ts, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS minute,
        last(sample_value ORDER BY partition_no, offset_no) AS sample_value
    FROM decode_metrics
    GROUP BY ALL
),
grid AS (
    SELECT metric, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS sample_ts
    FROM readings
    GROUP BY metric
)
SELECT g.*, sample_value FROM grid g ASOF JOIN readings r ON r.metric = g.metric AND g.sample_ts >= r.ts
