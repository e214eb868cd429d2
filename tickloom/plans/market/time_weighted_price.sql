-- uses: usable_quotes
WITH held AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY asset, currency ORDER BY ts, seq), ts + INTERVAL 1 HOUR) AS held_until
    FROM usable_quotes
),
parts AS (
    SELECT *, epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS micros
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM held)
)
SELECT asset, currency, hour_start, sum(micros) / 1e6 AS covered_seconds, sum(price * micros) / sum(micros) AS avg_price
FROM parts
WHERE micros > 0
GROUP BY ALL
